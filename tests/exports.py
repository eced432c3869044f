"""Small synthetic exports for the ingest job tests."""

import csv
import json
from pathlib import Path

from starsift.locations import Locations
from starsift.sources.processed import MANIFEST_FILE

HEADER = "Reviewer Name,Country,Review Date,Rating,Review Title,Review Text\n"

EXPORTS = {
    "day1.csv": f"""{HEADER}Ann,us,2024-03-05,5,Kettle,great
Ann,us,2024-03-05,5,Kettle,great
Bo,gb,2024-03-06,1,Lamp,awful
Cy,de,2024-03-07,3,Mug,it is a mug
Di,de,2024-03-07,3,Mug,one field,too many
""",
    "day2.csv": "Review Text,Review Title,Rating,Review Date,Reviewer Name\n"
    "now it is broken,Kettle,5,2024-03-05,Ann\n",
    "nothing.csv": HEADER,
    "oversize.csv": f"{HEADER}Ed,us,2024-03-08,99999999999,Fan,good\n",
    "headless.csv": "just,some,text\n",
    "empty.csv": "",
    "notes.txt": "not an export",
}

# Expected name, country, text and sentiment in the table after all exports are ingested.
TABLE_COLUMNS = ("reviewer_name", "country", "review_text", "sentiment_text")
EXPECTED_TABLE_ROWS = [
    ("Ann", "United States", "now it is broken", "Negative"),
    ("Bo", "United Kingdom", "awful", "Negative"),
]
EXPECTED_LOADED_FILES = ["day1.csv", "day2.csv", "nothing.csv"]


def write_landing_exports(locations: Locations, *file_names: str) -> None:
    """Write the named exports (all by default) to the landing directory."""
    for file_name in file_names or EXPORTS:
        write_landing_file(locations, file_name, EXPORTS[file_name])


def write_landing_file(locations: Locations, file_name: str, text: str) -> None:
    Path(locations.landing).mkdir(exist_ok=True)
    Path(locations.landing, file_name).write_text(text)


def read_output_parts(output_dir: Path) -> list[list[dict]]:
    """Read the records in each part file of a processed output, as an external consumer would."""

    def read_part(part: dict) -> list[dict]:
        with (output_dir / part["file_name"]).open(
            encoding="utf-8", newline=""
        ) as file:
            return list(csv.DictReader(file))

    return list(map(read_part, json.loads((output_dir / MANIFEST_FILE).read_text())))


def list_file_names(directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    return sorted(path.name for path in Path(directory).glob("*"))


def list_archived_names(locations: Locations) -> list[str]:
    """Return the archived file names without their timestamp prefix."""
    return sorted(name.split("_", 2)[2] for name in list_file_names(locations.archive))


def markers(locations: Locations) -> list[dict]:
    """Return the parsed marker files, oldest first."""
    return [
        json.loads(path.read_text())
        for path in sorted(Path(locations.markers).glob("*.json"))
    ]
