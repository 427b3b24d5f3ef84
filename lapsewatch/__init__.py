"""Customer-retention analytics on Spark: from raw shop data to churn scores and reports."""

from lapsewatch.spec import FeatureSpec

__all__ = ["FeatureSpec"]
