"""Names of the warehouse tables shared between jobs."""

DELIVERY_LAYOUTS = "delivery_layouts"
EVENTS = "clean_fault_events"
REGISTER = "clean_register"
ASSET_MASTER = "asset_master"
SURVIVAL_BASE = "survival_base"
EXTREME_LIFETIMES = "extreme_lifetimes"
REJECTED_FAULTS = "rejected_faults"
TEMPORAL_ISSUES = "temporal_issues"
DURATION_OUTLIERS = "duration_outliers"
RUN_METADATA = "run_metadata"
PREPARED_INPUTS = "prepared_inputs"
FEATURES = "feature_table"
CURRENT_SCORES = "current_model_scores"
DELIVERED_ENSEMBLE = "delivered_ensemble"
MODELS = "fitted_models"
FIT_INPUTS = "fit_inputs"
FITTED_SCORES = "fitted_scores"
ENSEMBLE = "ensemble"
CHRONIC_MASTER = "chronic_master"
CHRONIC_LIST = "chronic_list"
OUTSIDE_RISK = "outside_risk"
WORK_LISTS = "work_lists"
MODEL_COMPARISON = "model_comparison"
STAGE_LOG = "stage_log"
