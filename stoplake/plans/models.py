"""Plans that train and evaluate models on the warehouse rows."""

from pyspark.sql import DataFrame, SparkSession

from stoplake.models import charge_codes, forecast, outcomes, zone_centers
from stoplake.sources.tables import read_violations
from stoplake.workspace import scratch_path


def accident_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on stop features, then predict the accident probability for each held-out row."""
    model_dir = scratch_path(spark, "accident-model")
    return outcomes.train_and_score(
        read_violations(spark, data_dir), outcomes.ACCIDENT, model_dir
    )


def citation_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict the citation probability for each held-out charge."""
    model_dir = scratch_path(spark, "citation-model")
    return outcomes.train_and_score(
        read_violations(spark, data_dir), outcomes.CITATION, model_dir
    )


def charge_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict the charge code for each held-out or unlabeled description."""
    return charge_codes.train_and_predict(
        read_violations(spark, data_dir), scratch_path(spark, "charge-model")
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each sub-agency's daily volume forecast against actuals for the last four weeks."""
    return forecast.backtest_daily_volume(read_violations(spark, data_dir))


def accident_zone_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accident to the nearest of 20 fitted cluster centers."""
    return zone_centers.assign_accident_zones(read_violations(spark, data_dir))
