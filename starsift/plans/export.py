"""Export job: write processed reviews as CSV files and verify them by reading them back."""

from pyspark.sql import DataFrame

from starsift.errors import ExportMismatchError
from starsift.operators.csv_export import (
    FileLayouts,
    find_mismatched_files,
    file_layouts,
    with_layout,
)
from starsift.sources.processed import ProcessedFolder


def export_csv(df: DataFrame, output_path: str) -> FileLayouts:
    """Write the string-typed rows as one CSV output per `file_name` and return the file layouts."""
    layouts = file_layouts(df)
    folder = ProcessedFolder(df.sparkSession, output_path)
    folder.write(df, layouts)
    mismatch = find_mismatched_files(
        with_layout(df, layouts), folder.read(layouts.files)
    ).first()
    if mismatch:
        raise ExportMismatchError(
            f"{mismatch.file_name} in {output_path} reads back differently"
        )
    return layouts
