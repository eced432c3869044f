"""Load the three lookup tables from Parquet, plain text files or the built-in defaults."""

import logging
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lower, upper

from starsift.defaults.countries import COUNTRY_NAMES
from starsift.defaults.lexicon import LEXICON, MODIFIERS
from starsift.functions.numbers import strict_double
from starsift.functions.text import clean_text, strip
from starsift.operators.dictionary import Dictionary
from starsift.operators.transform import transform_reviews
from starsift.schemas import (
    COUNTRY_CODE_SCHEMA,
    LEXICON_ENTRY_SCHEMA,
    STOP_WORD_SCHEMA,
    to_ddl,
    create_local_df,
)

log = logging.getLogger(__name__)

_FIRST_FIELD = r"split_part(value, '\t', 1)"
_SECOND_FIELD = r"split_part(value, '\t', 2)"


@dataclass(frozen=True)
class Lookups:
    """The lookup tables used by the jobs.

    With `full_rules`, polarity scoring also handles lexicon idioms, 'least', 'never so' and 'kind of'.
    """

    countries: DataFrame
    lexicon: Dictionary
    stop_words: Dictionary
    full_rules: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        countries: str | None = None,
        lexicon: str | None = None,
        stop_words: str | None = None,
        full_rules: bool = False,
    ) -> "Lookups":
        """Load the tables from the given paths. Paths not ending in '.parquet' are read as text."""
        return cls(
            read_countries(spark, countries),
            Dictionary(read_lexicon(spark, lexicon)),
            Dictionary(read_stop_words(spark, stop_words)),
            full_rules,
        )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Transform raw records into processed reviews using these lookups."""
        return transform_reviews(raw_df, self.countries, self.lexicon, self.full_rules)


def read_countries(spark: SparkSession, location: str | None) -> DataFrame:
    """Read the country code table. Text files have a tab-separated code and name on each line."""
    if location is None:
        return create_local_df(spark, COUNTRY_CODE_SCHEMA, list(COUNTRY_NAMES.items()))
    if location.endswith(".parquet"):
        return spark.read.schema(to_ddl(COUNTRY_CODE_SCHEMA)).parquet(location)
    code = strip(_FIRST_FIELD)
    name = strip(_SECOND_FIELD)
    lines_df = spark.read.text(location).where(name != "")
    return lines_df.groupBy(upper(code).alias("country_code")).agg(
        F.min(name).alias("country_name")
    )


def read_lexicon(spark: SparkSession, location: str | None) -> DataFrame:
    """Read the polarity lexicon. Text lines are tab-separated: word, valence, optional extra fields.

    Multi-word entries are idioms. Published lexicons in this format omit boosters and negations, so
    the built-in ones are added. The valences of duplicate entries are averaged.
    """
    if location is None:
        log.warning(
            "No lexicon was given. The built-in one has only %d entries, and reviews without any "
            "of them are dropped as neutral.",
            len(LEXICON),
        )
        return create_local_df(spark, LEXICON_ENTRY_SCHEMA, LEXICON)
    if location.endswith(".parquet"):
        return spark.read.schema(to_ddl(LEXICON_ENTRY_SCHEMA)).parquet(location)
    modifiers_df = create_local_df(spark, LEXICON_ENTRY_SCHEMA, MODIFIERS)
    entries_df = (
        spark.read.text(location)
        .withColumn("entry", lower(clean_text(_FIRST_FIELD)))
        .groupBy("entry", expr("if(contains(entry, ' '), 'idiom', 'word') AS kind"))
        .agg(avg(strict_double(_SECOND_FIELD)).alias("score"))
        .where("score != 0")
    )
    return entries_df.join(modifiers_df, "entry", "left_anti").union(modifiers_df)


def read_stop_words(spark: SparkSession, location: str | None) -> DataFrame:
    """Read the stop words, one per line in text files. Defaults to MLlib's English list."""
    if location is None:
        default_words = set(StopWordsRemover.loadDefaultStopWords("english"))
        return create_local_df(
            spark, STOP_WORD_SCHEMA, [(word,) for word in sorted(default_words)]
        )
    if location.endswith(".parquet"):
        return spark.read.schema(to_ddl(STOP_WORD_SCHEMA)).parquet(location)
    words_df = spark.read.text(location).select(lower(strip("value")).alias("word"))
    return words_df.where("word != ''").distinct()
