"""A small synthetic snapshot in which nearly every row is an edge case."""

import json
import math
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

from tests.support import write_snapshot

NOON = datetime(2025, 6, 1, 12)

COUNTRIES = {"US": "Unitia", "NA": "Namland", "DE": "Deutland", "SS": "Unitia"}
STOP_WORDS = ["the", "is", "not", "and", "it", "of"]
LEXICON = {
    "word": {
        "good": 1.9,
        "great": 3.1,
        "bad": -2.5,
        "awful": -3.1,
        "meh": -0.1,
        "kind": 2.4,
        "bomb": -2.2,
        ":)": 2.0,
        ":-(": -1.5,
        "<3": 1.9,
        "süß": 1.1,
        "καλός": 1.4,
    },
    "booster": {"very": 0.293, "so": 0.293, "slightly": -0.293},
    "negation": {"not": -0.74, "never": -0.74, "isn't": -0.74},
    "idiom": {
        "the bomb": 3.0,
        "bad to beat": 1.5,
        "not bad": 0.9,
        "too good for": -1.0,
    },
}

TEXTS = [
    "good",
    "bad bad bad!!!!!!",
    "good?? GREAT??? awful",
    "GOOD AND GREAT",
    "GOOD 42",
    "not very slightly meh",
    "slightly slightly not meh",
    "good but awful, BUT great",
    "great awful!!",
    "never so good, never was this bad",
    "at least good; least bad; very least great",
    "kind of good, a kind man",
    "not bad to beat, the bomb. too good for me",
    '"good", (bad)... a good b c d good',
    ":) :-( <3 :)) ... -",
    "isn't good\u0085bad\x1cgreat　awful​good",
    "  lots \t\r\n of   good\n\nspace  ",
    "SÜß Süß ΚΑΛΌΣ İyi 好好 good",
    "😀" * 60 + " good",
    'back\\slash "quoted" good_ bad_bad 4.99 wasn\'t ½½',
    "good " * 5000 + "but awful",
    "nothing to see",
    "",
    " \t ",
    None,
]
DATES = [
    "2024-03-05T10:20:30.000Z",
    "2024-03-05",
    " 2024-02-29 23:59:59.999999 ",
    "2024-03-10T02:30:00",
    "2024-03-05T23:20:30-05:30",
    "2024-03-05 00:00:00.5+18:00",
    "2024-03-05 00:10:00-00:30",
    "2024-03-05T10:20:30+18:01",
    "2024-03-05T24:00:00",
    "2024-03-05T10:20:60",
    "2024-03-05T10:20",
    "2024-03-05T10:20:30.1234567Z",
    "2024-03-05Z",
    "2024-03-05\n",
    "\t2024-03-05",
    "2023-02-29",
    "2024-3-5",
    "1678-01-01T00:00:00.25+01:00",
    "1677-12-31",
    "2261-12-31T23:59:59-02:00",
    "2262-01-01",
    "2025-05-25T12:00:00",
    "March 5, 2024",
    "sEPTEMBER 09, 1969",
    "February 30, 2024",
    "Mar 5, 2024",
    "May 0, 2024",
    "May 5, 1500",
    "２０２４-03-05",
    "",
    None,
]
NUMBERS = [
    "Rated 4 out of 5 stars",
    "1",
    "4.5",
    "1,204 reviews",
    "-2",
    "05",
    "five",
    "٣ 3",
    "2147483647",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "0000000000000000000000005",
    "",
    None,
]
CODES = [
    "US",
    "us",
    " de ",
    "NA",
    "nan",
    " None ",
    "",
    None,
    "XX",
    "xx ",
    "U S",
    "ß",
    "Unitia",
]
NAMES = ["Ann", "ann", "Ann ", "", None, "nan", "A|4", "Zoë"]
TITLES = ["Good", " good  ", "", None, "x" * 49 + "  tail", "😀" * 51, "Awful\ntitle"]

HEADER = (
    "Reviewer Name,Profile Link,Country,Review Count,Review Date,Rating,Review Title,Review Text,"
    "Date of Experience"
)
SHORT_HEADER = "Review Text,Review Title,Review Date,Reviewer Name"
# These files are intentionally malformed.
FILES = {
    "a.csv": f"""\n\r\n{HEADER}\r
Ann,/a,US,3 reviews,2024-03-05T10:20:30.9Z,5,Good,"good, ""very""\r\n\r\ngood","March 1, 2024"\r
Ann,/a,US,3 reviews,2024-03-05T10:20:30.9Z,5,Other title,"good, ""very""\r\n\r\ngood",
Bo,/b,NA,N/A,junk,"None",5" of bad,back\\"slash bad,
Cy,/c,de,1,2024-03-06,1,Bad,short record

Di,/d,US,1,2024-03-06,1,Bad,one comma more,,
 \r
,,,,,,,,
""
Ed,/e,US,1,2024-03-06,1,"Bad"ly "said",lone\rreturn caf\xe9\xa0\x85bad,
Flo,/f,US,1,2024-03-06,1,Bad,"cut off,
here""",
    "b.csv": f"{SHORT_HEADER},Rating\nnow awful,Good,2024-03-05,Ann,5\ngreat,New,,,\n",
    "c d%20#[1]*.csv": f"{SHORT_HEADER},country,Review Text\ngood,Odd name,2024-01-01,Gil,us,bad",
    "_hidden.csv": f"country,Country,{SHORT_HEADER}\nUS,DE,good,Both,2024-01-01,Hal\r",
    "colon:ü.csv.csv": f'"{SHORT_HEADER.replace(",", '","')}"\n"good","T","2024-01-01","Io"\n',
    "oversize.csv": f"{SHORT_HEADER},Rating\ngood,T,2024-01-01,Jo,2147483648\ngood,T,,Ka,1\n",
    "neutral_oversize.csv": f"{SHORT_HEADER},Rating\nplain,T,,Lu,2147483648\ngood,T,,Lu,1\n",
    "done.csv": f"{SHORT_HEADER}\ngood,Done,2024-01-01,Mo\n",
    "extras.csv": f"id,{SHORT_HEADER},,Rating,Rating,Note\n"
    "7,good,T,,Pi,NA,4, 5 \n8,bad,U,,Qu,é,1,,x\n",
    "header_only.csv": HEADER,
    "semicolons.csv": f"{HEADER.replace(',', ';')}\na;b\n",
    "no_text.csv": "Reviewer Name,Review Date,review text\n",
    "marked.csv": f"\xef\xbb\xbf{HEADER}\n",
    "empty.csv": "",
    "blank.csv": "\r\n\n",
    "upper.CSV": f"{SHORT_HEADER}\ngood,T,2024-01-01,Ned\n",
    "partial.csv.tmp": HEADER,
}

FIRST = "processed_p_20250101_000000.csv"
SECOND = "processed_q_20250102_000000.csv"
RUN_MARKERS = [
    {
        "processed_at": "2025-05-01T00:00:00",
        "total_records": 1,
        "files": [f"x/{FIRST}", FIRST],
    },
    {
        "files": [SECOND],
        "total_records": 5,
        "processed_at": "2025-06-01T12:00:00.000001",
    },
    {"processed_at": "2025-06-01T12:00:00", "total_records": "4", "files": [SECOND]},
    {
        "processed_at": "2025-07-01T00:00:00.5",
        "total_records": 0,
        "files": ["gone", "dir/", ""],
    },
    {"processed_at": "2025-07-01 00:00:00", "total_records": 4.0, "files": [FIRST]},
    {"processed_at": "2025-02-30T00:00:00", "total_records": 2**63, "files": [FIRST]},
    {
        "processed_at": 5,
        "total_records": -(2**63),
        "files": ["processed_done_20250101_000000.csv"],
    },
    {
        "total_records": True,
        "files": ["processed_a_25_000000.csv", "processed_b_20250101_000000"],
    },
    {"files": []},
    {"files": FIRST},
    {"files": [FIRST, 1]},
    {"files": [FIRST, None]},
    {"files": [[FIRST]]},
    {"Files": [FIRST]},
    [{"files": [FIRST]}],
    None,
]
BROKEN_JSON = [
    None,
    "",
    '{"files": ["a"]',
    '{"files": ["a"]} x',
    '{"files": ["a"]}}',
    "{'files': ['a']}",
]

MODEL_TERMS = {
    1: {"good": (1.0, -1.0)},
    3: {
        "good": (1.5, 2.0),
        "bad": (1.5, -2.0),
        "good great": (2.0, 0.5),
        "süß": (3.0, 1.0),
    }
    | {
        "bad bad bad": (2.5, -0.25),
        "99 wasn": (1.0, 0.0),
        "καλός": (2.0, 0.3),
        "yi": (1.0, 1.0),
    },
    4: {"unseen": (1.0, 1.0)},
}
# Model 3 counts as the latest, although its timestamp ties with model 1. Model 2 has no terms.
MODELS = {
    1: (NOON, 0.0),
    2: (NOON - timedelta(days=9), 1.0),
    3: (NOON, -0.1),
    4: (NOON - timedelta(days=5), 0.2),
}


def write_edge_case_snapshot(output_dir: Path) -> Path:
    """Write all tables of the edge-case snapshot to `output_dir`."""
    markers = [*map(json.dumps, RUN_MARKERS), *BROKEN_JSON]
    requests = [
        {
            "request_id": i - 3,
            "sent_at": NOON + timedelta(hours=5 * i),
            "request_text": text,
        }
        for i, text in enumerate(TEXTS)
    ]
    return write_snapshot(
        output_dir,
        raw_reviews=_build_raw_reviews(),
        landing_files=[
            {
                "file_name": name,
                "arrived_at": NOON,
                "file_bytes": text.encode("latin-1"),
            }
            for name, text in FILES.items()
        ],
        stored_reviews=_build_stored_reviews(),
        processed_reviews=_build_processed_reviews(),
        run_markers=[
            {"marker_id": i, "marker_json": text} for i, text in enumerate(markers)
        ],
        score_requests=requests + requests[::3],
        **build_static_tables(),
    )


def build_static_tables() -> dict[str, list[dict]]:
    """Return the rows of the lookup and saved model tables, keyed by table name."""
    return {
        "country_codes": [
            {"country_code": c, "country_name": n} for c, n in COUNTRIES.items()
        ],
        "polarity_lexicon": [
            {"entry": entry, "kind": kind, "score": score}
            for kind, entries in LEXICON.items()
            for entry, score in entries.items()
        ],
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "saved_models": [
            {
                "model_id": model_id,
                "saved_at": saved_at,
                "c_value": 1.0,
                "intercept": intercept,
            }
            for model_id, (saved_at, intercept) in MODELS.items()
        ],
        "model_terms": [
            {"model_id": model_id, "term": term, "idf": idf, "weight": weight}
            for model_id, terms in MODEL_TERMS.items()
            for term, (idf, weight) in terms.items()
        ],
    }


def _build_cycled_rows(num_rows: int, **column_values: list) -> list[dict]:
    """Build rows by cycling through each column's values, covering many combinations."""
    rows = zip(range(num_rows), *map(cycle, column_values.values()))
    return [dict(zip(column_values, values)) for _, *values in rows]


def _build_raw_reviews() -> list[dict]:
    rows = _build_cycled_rows(
        200,
        file_name=["a.csv", "b.csv", "B.csv"],
        arrived_at=[
            NOON,
            NOON - timedelta(microseconds=1),
            datetime(2025, 3, 9, 2, 30),
            NOON,
        ],
        reviewer_name=NAMES,
        profile_link=["/a", "/b", None, "", "/a"],
        country=CODES,
        review_count=[*NUMBERS, "7"],
        review_date=DATES,
        rating=[*NUMBERS, "2", "5"],
        review_title=TITLES,
        review_text=TEXTS,
        date_of_experience=[*DATES, None, None],
    )
    overrides = [
        {},
        {"file_name": "c.csv", "arrived_at": NOON - timedelta(30)},
        {"review_title": "Another title"},
        {"review_text": "edited to awful", "profile_link": "/c"},
        {"file_name": "d.csv", "review_text": "edited to neutral"},
    ]
    rows += [row | override for row in rows[:60] for override in overrides]
    rows.append({"file_name": "incomplete.csv", "arrived_at": NOON})
    return [row | {"row_id": 7 * i - 100} for i, row in enumerate(rows)][::-1]


def _build_stored_reviews() -> list[dict]:
    rows = _build_cycled_rows(
        150,
        reviewer_name=NAMES,
        country=["Unitia", "unitia", "Do not mention", None],
        review_count=[1, None],
        review_date=[NOON - timedelta(days) for days in (0, 1, 33, 160, 190, 400)]
        + [None],
        rating=[5, 1, 4, 2, 3, 0, 9, -1, None],
        review_title=["good", None],
        review_text=["", None, "bad"],
        full_review=[*TEXTS, "good "],
        polarity_score=[
            0.9,
            -0.9,
            0.5,
            -0.5,
            0.1,
            -0.1,
            0.05,
            -0.05,
            0.0,
            math.nan,
            None,
        ]
        + [math.inf, -1.5],
        sentiment_label=[1, 0, 1, 0, None, -1, 1],
        sentiment_text=["Positive", "Negative", "positive", None, "Positive"],
    )
    return [row | {"id": f"id{i}"} for i, row in enumerate(rows)]


def _build_processed_reviews() -> list[dict]:
    valid_rows = _build_cycled_rows(
        40,
        id=["id0", "id1", "id9", "new", "id10", "", "newer"],
        reviewer_name=NAMES,
        country=["Unitia", None, "NA"],
        review_count=[" +7 ", "-2147483648", None, "007"],
        review_date=DATES,
        rating=["5", "2147483647", None],
        review_title=TITLES,
        review_text=TEXTS,
        date_of_experience=DATES[::-1],
        full_review=TEXTS[::-1],
        polarity_score=["0.9", "-.5", "5.", " 1E-3 ", None, "-0.0", "1e-999"],
        sentiment_label=["1", "0", None],
        sentiment_text=["Positive", None, "{}"],
    )
    absent = ["country", "rating"]
    rows_by_file = {
        FIRST: [row | {"absent_columns": []} for row in valid_rows],
        SECOND: [
            row | dict.fromkeys(absent) | {"absent_columns": absent}
            for row in valid_rows[2:6]
        ]
        + [
            {
                "id": "newest",
                "rating": "1",
                "absent_columns": ["country", "review_count"],
            }
        ],
    }
    invalid_values = [
        ("id", None),
        ("rating", "4.0"),
        ("rating", "\t4"),
        ("review_count", "2147483648"),
    ]
    invalid_values += [
        ("polarity_score", text) for text in ("0,73", "NaN", "1e999", "1d", "", ".")
    ]
    for i, (column, value) in enumerate(invalid_values):
        valid_row = rows_by_file[FIRST][i] | {"id": f"id{20 + i}"}
        rows_by_file[f"processed_z{i}_20250103_000000.csv"] = [
            valid_row,
            valid_row | {column: value},
        ]
    return [
        row | {"file_name": name, "line_no": 1 + i**4}
        for name, rows in rows_by_file.items()
        for i, row in enumerate(rows)
    ]
