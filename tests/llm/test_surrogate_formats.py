"""Surrogates where formats have few values. All addresses are made up for the
tests."""

from gridiron.llm import surrogates


def test_more_addresses_than_their_format_has_values(spark):
    texts = [f"Write to a@host{i}.example.org." for i in range(3000)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id int, text string, _new string, _doc string")
    rows = surrogates.with_surrogates(docs, "key").collect()
    made = {r.text.removeprefix("Write to ").removesuffix(".") for r in rows}
    assert len(made) == 3000 and all("@mail" in m for m in made)
    assert {(r._new, r._doc, r.entities_replaced) for r in rows} == {("x", "y", 1)}
