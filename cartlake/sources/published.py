"""Publish output directories that external tools read directly, such as extracts and exports."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from cartlake.sources.files import FileSystemClient

SUPERSEDED_DIR = "_superseded"


def get_superseded_folder(spark: SparkSession, folder: str) -> str:
    """Return the default archive location for a published directory's previous contents."""
    parent, _, name = FileSystemClient(spark).qualified(str(folder)).rpartition("/")
    return f"{parent}/{SUPERSEDED_DIR}/{name}"


def publish(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], None],
    archive_dir: str | None = None,
) -> None:
    """Replace a directory's contents with the output of ``write(staging_path)``.

    The new files are staged first, so they can be derived from the old ones and a failed write
    leaves the directory unchanged. The old files are moved to ``archive_dir`` rather than deleted.
    Raises ``FileExistsError`` if the directory contains anything other than Spark output.
    """
    fs, folder = FileSystemClient(spark), str(folder)
    names = fs.list_names(folder)
    if unexpected := [name for name in names if not name.startswith(("part-", "_"))]:
        raise FileExistsError(
            f"{folder} holds {unexpected[0]}, which is no earlier output."
        )
    archive_dir = archive_dir or get_superseded_folder(spark, folder)
    staging_path = fs.new_path(archive_dir)
    write(staging_path)
    if fs.exists(folder):
        fs.move(folder, f"{staging_path}-before")
    fs.move(staging_path, folder)
