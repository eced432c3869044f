"""Tests for the CLI, from landing files to sentiment labels, and for loading its lookup files."""

from starsift.cli import COMPLETE, main
from starsift.schemas import RAW_REVIEW_SCHEMA, REVIEW_SCHEMA, SCORE_REQUEST_SCHEMA
from starsift.sources.lookups import Lookups
from starsift.sources.quarantine import Quarantine
from starsift.sources.review_table import ReviewTable
from tests.exports import (
    HEADER,
    EXPECTED_TABLE_ROWS,
    TABLE_COLUMNS,
    write_landing_exports,
    write_landing_file,
    list_file_names,
)
from tests.support import assert_same_rows, frame, run_reference_sql, values, write_rows

# Synthetic review phrases, keyed by star rating.
PHRASES_BY_RATING = {
    5: [
        "great value",
        "love it",
        "works perfect",
        "excellent quality",
        "very satisfied",
    ],
    1: [
        "total waste",
        "it broke",
        "awful service",
        "poor quality",
        "very disappointed",
    ],
}


def test_pipeline_steps_run_as_separate_commands(spark, locations, tmp_path, capsys):
    root = str(tmp_path)
    table = ReviewTable(spark, str(tmp_path / "elsewhere"))
    table_args = ["--table", str(tmp_path / "elsewhere")]
    write_landing_exports(locations, "day1.csv")

    assert main(["transform", root]) == COMPLETE
    assert (
        main(["publish", root, f"{root}/batches", "--markers", f"{root}/published"])
        == COMPLETE
    )
    assert main(["load", root, *table_args]) == COMPLETE
    write_landing_exports(locations, "day2.csv")
    assert main(["watch", root, *table_args]) == COMPLETE
    capsys.readouterr()
    assert main(["compact", root, *table_args]) == COMPLETE

    assert len(capsys.readouterr().out.splitlines()) == 2
    assert len(list_file_names(f"{root}/batches")) == 1
    assert values(table.read(), *TABLE_COLUMNS) == EXPECTED_TABLE_ROWS


def test_backfill_overwrites_table_and_quarantines_oversized_rows(
    spark, locations, tmp_path
):
    table = ReviewTable(spark, locations.table)
    table.replace(frame(spark, REVIEW_SCHEMA, [{"id": "from before"}]))
    review = {"file_name": "a.csv", "review_title": "Lamp", "review_text": "great"}
    records = [
        review | {"row_id": 1, "reviewer_name": "Ann", "rating": "5"},
        review | {"row_id": 2, "reviewer_name": "Bo", "rating": "9" * 12},
    ]
    write_rows(tmp_path / "raw.parquet", RAW_REVIEW_SCHEMA, records)

    assert main(["backfill", str(tmp_path), str(tmp_path / "raw.parquet")]) == COMPLETE

    assert values(table.read(), "rating", "full_review") == [(5, "Lamp great")]
    assert values(Quarantine(spark, locations.quarantine).rows.read(), "rating") == [
        "9" * 12
    ]


def test_text_lexicon_idioms_apply_only_with_full_rules(
    spark, locations, tmp_path, caplog
):
    (tmp_path / "lexicon.tsv").write_text("bomb\t-2.2\nThe  bomb\t3\n")
    root = str(tmp_path)
    lexicon_args = ["--lexicon", str(tmp_path / "lexicon.tsv")]
    write_landing_file(
        locations, "a.csv", f"{HEADER}Ann,us,2024-03-05,5,Lamp,it is the bomb\n"
    )
    record = {
        "row_id": 1,
        "file_name": "a.csv",
        "review_title": "Fan",
        "review_text": "the bomb",
    }
    write_rows(tmp_path / "raw.parquet", RAW_REVIEW_SCHEMA, [record])

    def run_and_get_sentiments(*args: str) -> list[str]:
        assert main([*args, *lexicon_args]) == COMPLETE
        return values(ReviewTable(spark, locations.table).read(), "sentiment_text")

    assert run_and_get_sentiments("ingest", root, "--upload", "--full-rules") == [
        "Positive"
    ]
    assert run_and_get_sentiments("rescore", root) == ["Negative"]
    assert run_and_get_sentiments("rescore", root, "--full-rules") == ["Positive"]
    assert run_and_get_sentiments("backfill", root, f"{root}/raw.parquet") == [
        "Negative"
    ]
    assert run_and_get_sentiments(
        "backfill", root, f"{root}/raw.parquet", "--full-rules"
    ) == ["Positive"]
    assert "No lexicon was given" not in caplog.text
    Lookups.load(spark)
    assert "No lexicon was given" in caplog.text


def test_query_command_writes_parquet(spark, data, tmp_path):
    data_dir = data / "sf0.001"
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["query", "training_class_balance", str(data_dir), "--output", output_path]
        )
        == COMPLETE
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_sql("training_class_balance", data_dir),
    )


def test_loads_lookups_from_text_files(spark, tmp_path):
    files = {
        "countries": "us\tUnitia\nNA\t Namland \nno name\n",
        "lexicon": "Good\t1.9\t0.9\t[2, 1]\nok\t1\nok\t2\nnot\t-1\nword\tmany\n\n:)\t2.0\n",
        "stop_words": "The\n the \n\nand\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)

    lookups = Lookups.load(spark, **{name: str(tmp_path / name) for name in files})

    assert values(lookups.countries) == [("NA", "Namland"), ("US", "Unitia")]
    assert values(lookups.stop_words.frame, "word") == ["and", "the"]
    assert values(lookups.lexicon.frame.where("kind = 'word' OR entry = 'not'")) == [
        (":)", "word", 2.0),
        ("good", "word", 1.9),
        ("not", "negation", -0.74),
        ("ok", "word", 1.5),
    ]


def test_default_lookups_have_unique_keys(lookups):
    for lookup_df in (
        lookups.countries,
        lookups.lexicon.frame,
        lookups.stop_words.frame,
    ):
        keys = values(lookup_df, lookup_df.columns[0])
        assert len(keys) == len(set(keys)) > 100
