"""DataFrame operators: request checks, point preparation, sampling, trees, scoring, reports."""
