"""Default reporting date for the built-in queries. Pass a different `spec` to override it."""

from datetime import date, timedelta

from lapsewatch.spec import FeatureSpec

SPEC = FeatureSpec(as_of=date(2017, 1, 1))


def reporting_year(spec: FeatureSpec) -> int:
    """Return the year of the day before the as-of date."""
    return (spec.as_of - timedelta(1)).year
