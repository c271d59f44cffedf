"""Stored results that a later run replaces as a whole or not at all, also with several writers.

A run writes to a folder of its own, a generation, and then adds one entry to the log of
commits beside it. Entries are numbered and each is created only if its number is still free, so
of two writers that finish together one gets the number and the other learns of it. Readers
follow the last entry: they never see a half-written generation or parts of two, an empty
result replaces a full one, and nothing stored earlier is deleted.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from zoneweave.session import shared_dir


class CommitConflict(RuntimeError):
    """Another writer committed first, to a result that this one was built on."""


class Commit(NamedTuple):
    number: int
    folder: str
    #: Where the result stands among others of its kind, such as a version; see :func:`make_current`.
    rank: str | None
    #: The state of the files it was made from; see :func:`files_state`.
    made_from: str | None


#: The state before the first commit.
NOTHING = Commit(-1, "", None, None)


def store_dir(spark: SparkSession, tables: str) -> str:
    """Where jobs over one folder of tables keep their results, unless told otherwise."""
    name = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/zoneweave/store/{name}"


def _hadoop(spark: SparkSession, path: str):
    """``path`` for Hadoop, and the file system that holds it."""
    jvm = spark._jvm.org.apache.hadoop.fs
    where = jvm.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def create_if_absent(spark: SparkSession, path: str, content: str) -> bool:
    """Create the file ``path`` with its whole content; False if there is one already.

    The content goes to a file of its own first, which then takes the name in one step that
    fails if the name is taken. On disks that is a hard link, elsewhere a rename that does not
    replace; the file system must make it one step, as HDFS does.
    """
    draft, files = _hadoop(spark, f"{path}.{uuid.uuid4().hex}.draft")
    target = _hadoop(spark, path)[0]
    stream = files.create(draft, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    try:
        if files.getUri().getScheme() == "file":
            try:
                os.link(draft.toUri().getPath(), target.toUri().getPath())
            except FileExistsError:
                return False
            return True
        context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration())
        no_options = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(draft, target, no_options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in error.java_exception.toString():
                return False
            raise
        return True
    finally:
        files.delete(draft, False)


def last_commit(spark: SparkSession, path: str) -> Commit:
    """The newest commit under ``path``, or ``NOTHING``."""
    log, files = _hadoop(spark, f"{path}/commits")
    if not files.exists(log):
        return NOTHING
    names = [entry.getPath().getName() for entry in files.listStatus(log)]
    numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
    if not numbers:
        return NOTHING
    entry = files.open(_hadoop(spark, f"{path}/commits/{max(numbers):012d}.json")[0])
    try:
        content = json.loads(bytes(entry.readAllBytes()))
    finally:
        entry.close()
    return Commit(max(numbers), content["folder"], content["rank"], content["made_from"])


def files_size(spark: SparkSession, path: str) -> int:
    """The number of bytes of all files under ``path``."""
    where, files = _hadoop(spark, path)
    return files.getContentSummary(where).getLength()


def files_state(spark: SparkSession, *paths: str) -> str:
    """A checksum of the names, sizes and times of all files under ``paths``, to tell whether they changed."""
    found = []
    for path in paths:
        where, files = _hadoop(spark, path)
        listed = files.listFiles(where, True)
        while listed.hasNext():
            entry = listed.next()
            found.append(f"{entry.getPath()} {entry.getLen()} {entry.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def current_generation(spark: SparkSession, path: str, made_from: str | None = None) -> str | None:
    """The folder of the current generation under ``path``, if there is one, and if it was ``made_from`` the given state."""
    newest = last_commit(spark, path)
    outdated = made_from is not None and newest.made_from != made_from
    return None if newest is NOTHING or outdated else f"{path}/{newest.folder}"


def new_generation(path: str) -> str:
    """A folder for the next generation; nobody reads it before it is made current."""
    return f"{path}/generation-{uuid.uuid4().hex}"


def make_current(spark: SparkSession, path: str, folder: str, after: Commit | None = None,
                 rank: str | None = None, made_from: str | None = None) -> bool:
    """Let readers of ``path`` see the generation in ``folder`` from now on.

    A result built on an earlier commit names it in ``after``: if another one came since,
    nothing changes and :class:`CommitConflict` is raised. Other results replace whatever is
    there, except that one with a ``rank`` never replaces one of a higher rank; then the
    answer is False. ``folder`` lies in ``path`` or beside it.
    """
    relative = folder.removeprefix(f"{path}/")
    if relative == folder:
        relative = f"../{folder.removeprefix(path.rsplit('/', 1)[0] + '/')}"
    while True:
        newest = last_commit(spark, path)
        if after is not None and newest.number != after.number:
            raise CommitConflict(f"{path} changed while a new generation was made from it")
        if rank is not None and newest.rank is not None and newest.rank > rank:
            return False
        entry = json.dumps({"folder": relative, "rank": rank, "made_from": made_from})
        if create_if_absent(spark, f"{path}/commits/{newest.number + 1:012d}.json", entry):
            return True
