"""Tests for the training job, the model store and the pipeline from ingestion to scoring."""

import logging
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from starsift.clock import utc_now
from starsift.errors import ModelUnavailableError
from starsift.operators.dictionary import Dictionary
from starsift.operators.logistic import FitResult
from starsift.schemas import (
    PROCESSED_REVIEW_SCHEMA,
    REVIEW_SCHEMA,
    SCORE_REQUEST_SCHEMA,
    STOP_WORD_SCHEMA,
    create_local_df,
)
from starsift.sources.markers import MarkerFolder
from starsift.sources.models import ModelStore
from starsift.sources.tables import Table
from tests.exports import markers
from tests.support import frame, stopping_after, values


def save(store: ModelStore, as_of=None, stop_words=(), **weights: float) -> int:
    terms = {
        "term": list(weights),
        "idf": [1.0] * len(weights),
        "weight": list(weights.values()),
    }
    fit = FitResult(
        1.0, pa.table(terms), intercept=0.0, train_rows=2, objective=1.0, iterations=1
    )
    stop_words_df = create_local_df(
        store.spark, STOP_WORD_SCHEMA, [(word,) for word in stop_words]
    )
    return store.save(fit, Dictionary(stop_words_df), as_of or utc_now())


def make_score_requests(spark, *texts):
    rows = [{"request_id": i, "request_text": text} for i, text in enumerate(texts)]
    return frame(spark, SCORE_REQUEST_SCHEMA, rows)


def write_load_marker(spark, locations, *paths, records_per_file=1):
    rows = [(path, records_per_file) for path in paths]
    loaded_files_df = create_local_df(
        spark, {"path": "string", "records": "bigint"}, rows
    )
    MarkerFolder(spark, locations.markers).write(
        loaded_files_df, len(paths), records_per_file * len(paths), paths[0], utc_now()
    )


def test_interrupted_save_keeps_previous_model(spark, locations):
    store = ModelStore(spark, locations.models)
    first_model_id = save(store, good=1.0)
    with stopping_after(Table._write):
        save(store, lost=1.0)
    assert store.current().model_id == first_model_id

    save(store, as_of=datetime(2000, 1, 1), fresh=1.0)
    assert values(store.current().terms.frame, "term") == ["fresh"]


def test_current_raises_if_latest_model_is_empty_or_corrupt(spark, locations):
    store = ModelStore(spark, locations.models)
    save(store, good=1.0)
    store.add(
        (9, utc_now(), 1.0, 0.0),
        store.terms().limit(0),
        create_local_df(spark, STOP_WORD_SCHEMA),
    )
    with pytest.raises(ModelUnavailableError, match="no terms"):
        store.current()

    for file in Path(locations.models).rglob("*.parquet"):
        file.write_bytes(b"damaged for the test")
    with pytest.raises(ModelUnavailableError, match="Can't read"):
        ModelStore(spark, locations.models).current()
