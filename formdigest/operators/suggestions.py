"""Directory names for submitted coach spellings that match no record.

If two names are at most two edits apart and one is cut into three parts, at
least one part stands unchanged in the other, moved by at most two characters.
So names meet through equal parts, and only those that share one are compared.
The work per name grows with its length, however long the directory is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formdigest.functions.text import normalize_key
from formdigest.operators.feedback import coach_keys

EDITS = 2
PARTS = EDITS + 1


def _bounds(length: Column, part: Column) -> tuple[Column, Column]:
    """Where a part of a name of some length begins, counted from 0, and its length."""
    begin, end = (F.floor(length * n / PARTS).cast("int") for n in (part, part + 1))
    return begin, end - begin


def _parts(name: Column) -> Column:
    """The name's own parts, with its length."""
    length = F.length(name)

    def one(part: Column) -> Column:
        begin, size = _bounds(length, part)
        return F.struct(length.alias("length"), part.alias("part"), F.substring(name, begin + 1, size).alias("content"))

    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), one)


def _possible_parts(name: Column) -> Column:
    """What the parts of a name within reach can be: for each length and part, the text there moved by up to two."""
    shifts = F.sequence(F.lit(-EDITS), F.lit(EDITS))

    def of_length(more: Column) -> Column:
        length = F.length(name) + more

        def of_part(part: Column) -> Column:
            begin, size = _bounds(length, part)

            def moved(shift: Column) -> Column:
                at = begin + shift
                fits = (at >= 0) & (at + size <= F.length(name))
                return F.when(fits, F.struct(length.alias("length"), part.alias("part"), F.substring(name, at + 1, size).alias("content")))

            return F.transform(shifts, moved)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), of_part))

    return F.array_distinct(F.array_compact(F.flatten(F.transform(shifts, of_length))))


def suggest_coach_names(unmatched: DataFrame, coaches: DataFrame) -> DataFrame:
    """Every directory key within two edits of each unmatched spelling's key, with the spelling's responses."""
    known = coach_keys(coaches).select(F.col("_coach_key").alias("coach_key")).distinct()
    submitted = unmatched.select("coach_name", "responses", normalize_key(F.col("coach_name")).alias("written"))
    spellings = submitted.select("written").distinct()
    meeting = ["length", "part", "content"]
    near = spellings.select("written", F.inline(_possible_parts(F.col("written")))).join(known.select("coach_key", F.inline(_parts(F.col("coach_key")))), meeting)
    distance = F.levenshtein("written", "coach_key", EDITS)
    found = near.select("written", "coach_key").distinct().withColumn("distance", distance).where("distance >= 0")
    return submitted.join(found, "written").select("coach_name", "coach_key", "distance", "responses")
