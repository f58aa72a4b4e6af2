"""Monitor a saved taste model's prediction error on incoming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.dates import utc_date
from reelmark.functions.votes import rmse
from reelmark.models.taste import TasteModel
from reelmark.rules import DEFAULT_RULES, Rules
from reelmark.sources import schemas
from reelmark.sources.batch_tables import BatchLog
from reelmark.streaming.job import StreamJob, filter_valid_ratings

SCORED_SCHEMA = f"{schemas.RATINGS}, is_known boolean, prediction double"


class ModelScoring(StreamJob):
    """Scores each valid feed row with the model and appends it to ``<folder>/scored``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._model = TasteModel.load(spark, model_path)
        self._scored = BatchLog(spark, f"{folder}/scored", SCORED_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream_df, self.rules)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scored.write(batch_id, self._model.predict(batch_df, self.rules))

    def result(self) -> DataFrame:
        return self._scored.read()

    def daily_error(self) -> DataFrame:
        """Return model RMSE, mean-baseline RMSE, and total and known pair counts per UTC day."""
        by_date = self.result().groupBy(utc_date(F.col("ts")).alias("rating_date"))
        return by_date.agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_known").alias("n_known"),
            rmse(F.col("prediction")).alias("rmse"),
            rmse(F.lit(self._model.mean)).alias("baseline_rmse"),
        )
