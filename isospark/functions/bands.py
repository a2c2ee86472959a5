"""Score bands: above 0.6 is an anomaly, 0.5 to 0.6 inclusive borderline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names, from most to least anomalous.
BANDS = ("anomaly", "borderline", "normal")

ANOMALY_ABOVE = 0.6
BORDERLINE_FROM = 0.5


def score_band(score: Column) -> Column:
    """Band of an anomaly score; null scores get a null band."""
    return (
        F.when(score > F.lit(ANOMALY_ABOVE), F.lit("anomaly"))
        .when(score >= F.lit(BORDERLINE_FROM), F.lit("borderline"))
        .when(score < F.lit(BORDERLINE_FROM), F.lit("normal"))
    )
