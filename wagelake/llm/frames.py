"""Small helpers that the operators on text share."""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from functools import lru_cache
from pathlib import Path

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.sources.tables import run_folder

WHITE_SPACE = " \t\n\x0b\f\r"


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns of these names in any case, so that results can take the names."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def words(text: Column) -> Column:
    """The runs of characters other than white space, in order; none for an empty text."""
    return F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda w: w != "")


def text_or_empty(name: str = "text") -> Column:
    """The column of this name, with null read as the empty text."""
    return F.coalesce(F.col(f"`{name}`"), F.lit(""))


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


@lru_cache(maxsize=8)
def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers of the session, which may not have it installed; once is enough."""
    package = Path(__file__).resolve().parents[1]
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as files:
        for file in sorted(package.rglob("*.py")):
            files.write(file, file.relative_to(package.parent).as_posix())
    folder = run_folder(spark, "code")
    store, path = store_of(folder)
    store.create_dir(path)
    name = f"{package.name}-{uuid.uuid4().hex}.zip"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data.getbuffer())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
