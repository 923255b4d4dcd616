"""Lineage read from landed file paths.

Two layouts are recognised:

* ``media/<media_id>/<yyyyMMdd_HHmmss>.json`` (one document per file), and
* ``<feed>/media_id=<media_id>/run=<yyyyMMdd_HHmmss>/part-NNNNN.json[l]``
  (partition folders; several part files per run).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATE_MEDIA = r"(?:^|/)state/([^/]+)/last_run\.json$"


def _segments(path: Column) -> Column:
    return F.split(path, "/")


def _after(path: Column, marker: str) -> Column:
    """The path segment that starts with ``marker`` (e.g. ``media_id=``), without the marker."""
    seg = F.try_element_at(F.filter(_segments(path), lambda s: s.startswith(marker)), F.lit(1))
    return F.when(seg.isNotNull() & (F.length(seg) > len(marker)), F.substring(seg, len(marker) + 1, (1 << 31) - 1))


def media_id_of(path: Column) -> Column:
    """The media id of a landed file: the ``media_id=`` folder value, else the folder name.

    Plain string functions (no regular expressions): this runs once per landed line.
    """
    segs = _segments(path)
    n = F.size(segs)
    folder = F.try_element_at(segs, F.lit(-2))
    folder_layout = (n >= 3) & F.try_element_at(segs, F.lit(-3)).isin("media", "visitors") & ~folder.contains("=")
    return F.coalesce(_after(path, "media_id="), F.when(folder_layout, folder))


def stamp_of(path: Column) -> Column:
    """The ``yyyyMMdd_HHmmss`` run stamp of a landed file: ``run=`` folder, else the file name."""
    name = F.try_element_at(_segments(path), F.lit(-1))
    from_name = F.when(name.rlike(r"^[0-9]{8}_[0-9]{6}\.jsonl?$"), F.substring_index(name, ".", 1))
    run = _after(path, "run=")
    return F.coalesce(F.when(run.rlike(r"^[0-9]{8}_[0-9]{6}$"), run), from_name)


def state_media_id_of(path: Column) -> Column:
    """The media id of an ingest bookmark ``state/<media_id>/last_run.json``."""
    found = F.regexp_extract(path, STATE_MEDIA, 1)
    return F.when(found != "", found)
