"""Sentiment model storage. Each model is one folder with its parameters, terms and stop words."""

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit

from starsift.errors import STORAGE_ERRORS, ModelUnavailableError
from starsift.operators.dictionary import Dictionary
from starsift.operators.logistic import FitResult
from starsift.operators.scoring import Model
from starsift.parallel import run_concurrently
from starsift.schemas import (
    MODEL_TERM_SCHEMA,
    SAVED_MODEL_SCHEMA,
    STOP_WORD_SCHEMA,
    Schema,
    create_local_df,
)
from starsift.sources.tables import Table

# Each row holds a model's parameters, one of its terms or one of its stop words. `package` is null
# for models imported from separate tables, and for the stop words imported with them.
_PACKAGE_SCHEMA: Schema = {
    "package": "bigint",
    **SAVED_MODEL_SCHEMA,
    **MODEL_TERM_SCHEMA,
    **STOP_WORD_SCHEMA,
}


def newest(models_df: DataFrame) -> Row:
    """Return the row of the most recently saved model, even if it has no terms."""
    latest_row = models_df.orderBy(desc("saved_at"), desc("model_id")).first()
    if latest_row is None:
        raise ModelUnavailableError("No model has been saved")
    return latest_row


class ModelStore:
    """Stores all saved models. Each is committed atomically, so readers never see a partial model."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._table = Table(spark, location, _PACKAGE_SCHEMA)
        self._loaded: tuple[int, Model] | None = None

    def adopt(self, models_path: str, terms_path: str, stop_words_path: str) -> None:
        """Initialise the store from existing tables of models, terms and shared stop words."""
        self._table.adopt(models_path, terms_path, stop_words_path)

    def models(self) -> DataFrame:
        return (
            self._table.read()
            .where(isnotnull("intercept"))
            .select("package", *SAVED_MODEL_SCHEMA)
        )

    def terms(self) -> DataFrame:
        return self._table.read().where(isnotnull("term")).select(*MODEL_TERM_SCHEMA)

    def load(self, model_row: Row) -> Model:
        """Load the model identified by a row of `models`."""
        terms_df = self.terms().where(col("model_id") == model_row.model_id)
        is_model_stop_word = isnotnull("word") & col("package").eqNullSafe(
            model_row.package
        )
        stop_words_df = (
            self._table.read().where(is_model_stop_word).select(*STOP_WORD_SCHEMA)
        )
        return Model(
            model_row.model_id,
            model_row.intercept,
            Dictionary(terms_df),
            Dictionary(stop_words_df),
        )

    def current(self) -> Model:
        """Return the latest model, which is cached until another one is saved."""
        try:
            version = self._table.head().number
            if self._loaded is None or self._loaded[0] != version:
                model = self.load(newest(self.models()))
                run_concurrently(
                    self.spark,
                    [lambda: model.terms.local, lambda: model.stop_words.local],
                )
                self._loaded = (version, model)
        except STORAGE_ERRORS as error:
            location = self._table.folder.location
            raise ModelUnavailableError(f"Can't read {location}: {error}") from error
        model = self._loaded[1]
        if model.terms.is_empty:
            raise ModelUnavailableError(
                f"Model {model.model_id} is broken: it has no terms"
            )
        return model

    def save(self, fit: FitResult, stop_words: Dictionary, as_of: datetime) -> int:
        """Save the fit result and its training stop words as the current model.

        Returns the new model id. The model is timestamped with `as_of`, the time its training data
        was read, so that data loaded during training still counts as unseen.
        """
        max_id, max_saved_at = (
            self._table.read().agg(F.max("model_id"), F.max("saved_at")).first()
        )
        model_id = max(max_id or 0, 0) + 1
        model_row = (
            model_id,
            max(as_of, max_saved_at or as_of),
            fit.c_value,
            fit.intercept,
        )
        self.add(model_row, self.spark.createDataFrame(fit.terms), stop_words.frame)
        return model_id

    def add(
        self, model_row: tuple, terms_df: DataFrame, stop_words_df: DataFrame
    ) -> None:
        """Append one model. `model_row` holds its id, timestamp, C value and intercept."""
        package_df = create_local_df(self.spark, SAVED_MODEL_SCHEMA, [model_row])
        for component_df in (terms_df, stop_words_df):
            package_df = package_df.unionByName(component_df, allowMissingColumns=True)
        model_id = lit(model_row[0])
        self._table.append(
            package_df.withColumns({"model_id": model_id, "package": model_id}).hint(
                "rebalance"
            )
        )
