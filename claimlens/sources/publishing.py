"""Publishing data to one place, where readers always find the last complete copy.

Every copy is written to a folder of its own. Small numbered notes say which
copy is the current one; a note appears whole, by renaming, once its copy is
complete. A run that stops before leaves readers with the copy they had. Older
copies are not removed, as someone may still read them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from claimlens.workspace import file_system

NOTES = "current"


def new_copy(place: str) -> str:
    """A folder for the next copy."""
    return f"{place.rstrip('/')}/copy-{uuid.uuid4().hex}"


def _notes(spark: SparkSession, place: str) -> list[str]:
    fs, folder = file_system(spark, f"{place.rstrip('/')}/{NOTES}")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(name for name in names if name.endswith(".json"))


def published(spark: SparkSession, place: str) -> dict | None:
    """The current note of ``place``: its ``copy`` and the facts given with it; None if nothing is published."""
    notes = _notes(spark, place)
    if not notes:
        return None
    return json.loads(spark.read.text(f"{place.rstrip('/')}/{NOTES}/{notes[-1]}", wholetext=True).first()[0])


def publish(spark: SparkSession, place: str, copy: str, **facts) -> None:
    """Make the finished ``copy`` the one that readers of ``place`` find.

    If another run publishes at the same moment, one of them gets an error.
    """
    notes = _notes(spark, place)
    number = int(notes[-1].removesuffix(".json")) + 1 if notes else 1
    folder = f"{place.rstrip('/')}/{NOTES}"
    fs, draft = file_system(spark, f"{folder}/draft-{uuid.uuid4().hex}")
    _, note = file_system(spark, f"{folder}/{number:012d}.json")
    out = fs.create(draft)
    out.write(bytearray(json.dumps({"copy": copy, **facts}).encode()))
    out.close()
    if fs.exists(note) or not fs.rename(draft, note):
        raise FileExistsError(f"{place}: another run has just published")
