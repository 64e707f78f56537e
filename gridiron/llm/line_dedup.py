"""Removing passages that documents share.

Three kinds of runs of words are hashed: every three consecutive lines with
words, the whole text, and runs of words that start at places which the words
around them decide, so that equal passages have equal runs wherever in a line
they start. Every passage of ``passage`` words holds at least one such run. Of
each hash that occurs more than once in all documents, the first occurrence by
document id and place stays. The words of later ones are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.expressions import WHITE, let
from gridiron.llm.files import stored

_BLANKS = " \t\x0b\x0c\r"  # white space within a line
_APART = 16  # a run starts at one of so many consecutive words, or more
_PLACE_BITS = 31
_LINES, _WORDS, _WHOLE = range(3)


def _pieces(text: Column) -> Column:
    """The words of a text, each with the white space after it."""
    body = F.ltrim(text, F.lit(_BLANKS + "\n"))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"))


def _upto(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _starts(hashes: Column, n: Column) -> Column:
    """The places of the first least hash among each ``_APART`` consecutive
    words, of which the first ``n`` begin. Windows double until they have that
    length. A hash carries its place in its lower bits, so the least one tells
    where it is."""
    least = F.transform(hashes, lambda h, i: F.shiftleft(F.shiftright(h, _PLACE_BITS), _PLACE_BITS)
                        .bitwiseOR(i.cast("long")))

    def doubled(least: Column, width: int) -> Column:
        return let(least, lambda all_: F.zip_with(
            all_, F.slice(all_, width + 1, F.size(all_)), lambda one, other: F.least(one, other)))

    width = 1
    while width < _APART:
        least, width = doubled(least, width), 2 * width
    place = F.lit((1 << _PLACE_BITS) - 1)
    return F.transform(F.array_distinct(F.slice(least, F.lit(1), n)), lambda x: x.bitwiseAND(place).cast("int"))


def _runs(text: Column, window: int, passage: int) -> Column:
    """All hashed runs of a text with words. The place of a run is that of its first line
    or word, times three, plus its kind."""
    length = passage - _APART + 1
    run = "array<struct<hash:bigint,place:int>>"

    def of_lines(lines: Column) -> Column:
        return F.transform(_upto(F.size(lines) - window + 1), lambda i: F.struct(
            F.xxhash64(*[lines[i + k] for k in range(window)]).alias("hash"), (3 * i + _LINES).alias("place")))

    def of_words(hashes: Column) -> Column:
        n = F.greatest(F.size(hashes) - passage + 1, F.lit(0))
        starts = F.when(n > 0, _starts(hashes, n)).otherwise(F.array().cast("array<int>"))
        whole = F.array(F.struct(F.xxhash64(F.lit("whole"), hashes).alias("hash"), F.lit(_WHOLE).alias("place")))
        return F.concat(F.transform(starts, lambda i: F.struct(
            F.xxhash64(F.slice(hashes, i + 1, length)).alias("hash"), (3 * i + _WORDS).alias("place"))).cast(run),
            whole.cast(run))

    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(_BLANKS))) > 0),
                        lambda x: F.xxhash64(x))
    return F.concat(let(lines, of_lines).cast(run), let(
        F.transform(F.split(F.btrim(text, F.lit(_BLANKS + "\n")), WHITE), lambda w: F.xxhash64(w)), of_words))


def _spans(text: Column, places: Column, window: int, passage: int) -> Column:
    """The first and last words of runs, in order."""
    def found(pieces: Column) -> Column:
        last = F.size(pieces) - 1
        ends = F.filter(F.transform(pieces, lambda p, i: F.when(p.contains("\n") | (i == last), i)), lambda i: i.isNotNull())

        def span(ends: Column, place: Column) -> Column:
            at, kind = F.floor(place / 3).cast("int"), place % 3
            first = F.when(kind == _WORDS, at).when((kind == _WHOLE) | (at == 0), 0).otherwise(F.get(ends, at - 1) + 1)
            stop = F.when(kind == _WORDS, at + passage - _APART).when(kind == _WHOLE, last).otherwise(
                F.get(ends, at + window - 1))
            return F.struct(first.alias("start"), stop.alias("stop"))
        return let(ends, lambda all_: F.array_sort(F.transform(places, lambda place: span(all_, place))))
    return let(_pieces(text), found)


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the words of ``spans``, which are sorted. Lines of
    which nothing is left go as a whole."""
    def cut(pieces: Column) -> Column:
        size = F.size(pieces)

        def joined(before: Column, at: Column) -> Column:
            """What is kept before the word ``at``, the last words before it being removed."""
            last = pieces[at - 1]
            gap = F.ltrim(F.substring(last, F.length(F.rtrim(last, F.lit(_BLANKS + "\n"))) + 1, F.length(last)),
                          F.lit(_BLANKS))
            return let(F.struct(F.rtrim(before, F.lit(_BLANKS)).alias("text"), gap.alias("gap")), lambda x: let(
                (x["text"] == "") | x["text"].endswith("\n"), lambda fresh: (
                    F.when(fresh & (x["gap"] != ""), F.concat(x["text"], F.substring(x["gap"], 2, 1 << 30)))
                    .when(x["gap"] != "", F.concat(x["text"], x["gap"]))
                    .when(at == size, F.regexp_replace(x["text"], r"\n\z", ""))
                    .when(fresh, x["text"]).otherwise(F.concat(x["text"], F.lit(" "))))))

        def step(done: Column, span: Column) -> Column:
            more = F.array_join(F.slice(pieces, done["at"] + 1, span["start"] - done["at"]), "")
            return F.struct(
                F.when(span["start"] <= done["at"], done["text"]).when(done["at"] == 0, F.concat(done["text"], more))
                .otherwise(F.concat(joined(done["text"], done["at"]), more)).alias("text"),
                F.greatest(done["at"], span["stop"] + 1).alias("at"))

        lead = F.substring(text, F.lit(1), F.length(text) - F.length(F.ltrim(text, F.lit(_BLANKS + "\n"))))
        return let(F.aggregate(spans, F.struct(lead.alias("text"), F.lit(0).alias("at")), step), lambda done: F.when(
            done["at"] < size, F.concat(joined(done["text"], done["at"]), F.array_join(
                F.slice(pieces, done["at"] + 1, size), ""))).otherwise(joined(done["text"], size)))
    return let(_pieces(text), cut)


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           window: int = 3, passage: int = 50) -> DataFrame:
    """``docs`` with repeated passages removed from ``text_column``, and
    ``lines_removed``, by how many lines that made it shorter, at least 1
    where anything was removed.

    A passage is repeated if it has ``window`` lines with words, all of whose
    characters are equal, or ``passage`` words, or is a whole text. Of
    passages that start or end within a line, up to 15 words at either end can
    stay. Lines end at line feeds. Blank lines don't count as lines of a run,
    but go with the run around them. Null texts stay null; a text that is
    removed as a whole becomes empty. Null ids come first, as one document
    each by their text. Rows that repeat as a whole keep equal texts. A column
    named lines_removed is replaced.
    """
    own = [c for c in docs.columns if c != "lines_removed"]
    text, key = F.col(text_column), F.col(id_column)
    # A short hash is enough among rows that share an id.
    document = [key.alias("id"), F.when(key.isNull(), F.xxhash64(text)).otherwise(F.hash(text).cast("long")).alias("version")]
    found = stored(docs.where(F.btrim(text, F.lit(_BLANKS + "\n")) != "").select(*document, F.explode(_runs(text, window, passage)).alias("run"))
                   .select("id", "version", "run.*"), "runs")
    place = F.struct("id", "version", "place")
    first = found.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = found.join(first.select("hash", "first"), "hash").where(place != F.col("first"))
    # Stored, as its size then decides how it is joined.
    repeated = stored(later.groupBy("id", "version").agg(F.collect_set("place").alias("places")), "repeated")
    rows = docs.select(F.struct(*own).alias("row"), text.alias("text"), *document)
    same = rows["id"].eqNullSafe(repeated["id"]) & (rows["version"] == repeated["version"])
    joined = rows.join(repeated, same, "left").select("row", "text", F.when(
        F.col("places").isNotNull(), _without(F.col("text"), _spans(F.col("text"), F.col("places"), window, passage))).alias("clean"))

    def lines(part: str) -> Column:
        return F.when(F.col(part) == "", 0).otherwise(F.size(F.split(part, "\n")))
    return joined.select(*[F.coalesce("clean", "text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in own],
                         F.when(F.col("clean").isNull(), 0).otherwise(
                             F.greatest(F.lit(1), lines("text") - lines("clean"))).alias("lines_removed"))
