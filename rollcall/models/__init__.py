"""Models trained on usage data. Each takes a SparkSession and the directory of raw tables."""

from rollcall.models.churn import desktop_churn_model
from rollcall.models.forecast import activity_state_projection, desktop_dau_forecast
from rollcall.models.outliers import mobile_exclusion_impact, pathological_client_scores
from rollcall.models.segments import desktop_usage_segments

__all__ = [
    "activity_state_projection",
    "desktop_churn_model",
    "desktop_dau_forecast",
    "desktop_usage_segments",
    "mobile_exclusion_impact",
    "pathological_client_scores",
]
