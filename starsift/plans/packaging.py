"""Package models from separate tables into a model store and smoke test the stored copies."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col

from starsift.operators.scoring import prediction_counts, answer_requests
from starsift.parallel import run_concurrently
from starsift.schemas import SAVED_MODEL_SCHEMA, Schema, create_local_df
from starsift.sources.models import ModelStore
from starsift.sources.scratch import materialize

log = logging.getLogger(__name__)

_COUNTS = (
    "model_id",
    "term_count",
    "stop_word_count",
    "positives",
    "negatives",
    "unscored",
)
_SMOKE_TEST_SCHEMA: Schema = {
    **dict.fromkeys(_COUNTS, "bigint"),
    "mean_confidence": "double",
}
_MAX_CONCURRENT_SMOKE_TESTS = 4


def package_models(
    models: DataFrame, terms: DataFrame, stop_words: DataFrame, store: ModelStore
) -> None:
    """Save each model with its terms and the stop words. Log and skip models without terms."""
    term_counts = terms.groupBy("model_id").count()
    models_with_counts = models.join(term_counts, "model_id", "left").select(
        *SAVED_MODEL_SCHEMA, "count"
    )
    for *values, term_count in models_with_counts.toLocalIterator():
        if term_count:
            store.add(
                tuple(values), terms.where(col("model_id") == values[0]), stop_words
            )
        else:
            log.warning(
                "Model %d is broken and was not packaged: it has no terms", values[0]
            )


def smoke_test_models(store: ModelStore, requests: DataFrame) -> DataFrame:
    """Load each stored model and report its size and prediction stats on the distinct requests."""
    distinct_requests = materialize(requests.distinct(), "requests")

    def run_smoke_test(model_row: Row) -> tuple:
        model = store.load(model_row)
        predictions = answer_requests(distinct_requests, model, decimals=None)
        sizes = model.terms.frame.count(), model.stop_words.frame.count()
        return (
            model_row.model_id,
            *sizes,
            *predictions.agg(*prediction_counts(), avg("confidence")).first(),
        )

    smoke_tests = [
        partial(run_smoke_test, model_row) for model_row in store.models().collect()
    ]
    return create_local_df(
        store.spark,
        _SMOKE_TEST_SCHEMA,
        run_concurrently(store.spark, smoke_tests, _MAX_CONCURRENT_SMOKE_TESTS),
    )
