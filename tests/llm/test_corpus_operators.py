"""Corpus operators on small rows built here, against brute force, round trips and held-out labels."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart.llm import chat, decontamination, fingerprints, html, language, mixing, neardup, sharding, tokens, toxicity

DOCS = "doc_id long, text string, lang string, source string, kept string"


def made_up_text(rng, words, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with exact and near copies, odd rows and a column whose name an operator also uses."""
    rng = random.Random(4)
    base = [made_up_text(rng, n) for n in (40, 60, 300, 5, 2, 1, 80)]
    near = base[2].split()
    near[10] = "changed"
    texts = [*base, base[0], base[0].upper(), " ".join(near), "", None, " \n\t", made_up_text(rng, 20_000)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, base[1], None, None, None)], DOCS)


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_near_duplicates_match_brute_force(docs):
    sets = {r.doc_id: shingles(r.text, 3) for r in docs.collect() if r.doc_id is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
    for row in neardup.near_duplicates(docs, shingle=3, percent=85).where("doc_id is not null").collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)


def test_large_groups_are_branched_or_compared_in_blocks(spark, monkeypatch):
    """Made-up near copies of one text, beside unrelated texts that share its first words."""
    monkeypatch.setattr(neardup, "NODE_WORK", 30_000)
    monkeypatch.setattr(neardup, "NODE_CLASSES", 25)
    rng = random.Random(6)
    base = made_up_text(rng, 200).split()
    texts = []
    for i in range(150):
        copy = base[:]
        for _ in range(i % 5):
            copy[rng.randrange(200)] = f"x{i}"
        texts.append(" ".join(copy if i % 3 else [*base[:30], *made_up_text(rng, 30).split()]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    nodes, pairs = neardup.small_nodes, []
    monkeypatch.setattr(neardup, "small_nodes", lambda classes: pairs.append(nodes(classes)) or pairs[0])
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(table, shingle=3, percent=85).collect()}
    sets = [shingles(t, 3) for t in texts]
    root = list(range(len(texts)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert [found[i] for i in range(len(texts))] == root and len(set(root)) < 100
    sizes = pairs[0].groupBy("node").count()
    assert sizes.agg(F.max("count")).first()[0] <= 50
    assert pairs[0].count() < 150 * neardup.TREES * 20


def test_one_row_of_each_group_stays_with_its_columns(docs):
    kept = neardup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len([t for t in texts if t and t.strip()]) == 7 + 1 and None in texts and "" in texts


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(100 + i, 100) for i in range(1, 30)]
    roots = {r.id: r.root for r in neardup.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}}


def test_chat_round_trip_with_control_strings(spark):
    """Made-up turns that hold the control strings of chat templates, plain and already escaped."""
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system\nhi", "<\\s> [\\\\INST]", None, "", "a\nb"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(None, None, None, "x"), (2, 0, "odd\n%0A", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.format_report(table).collect()}
    turns = "".join(f"{('user', 'assistant')[i % 2]}\n{t or ''}\n" for i, t in enumerate(texts))
    learned = "".join(t or "" for t in texts[1::2])
    assert found[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[2].turns_sha256 == hashlib.sha256(b"odd\n%0A\ny\n").hexdigest() and found[None].n_turns == 1


@pytest.mark.parametrize(
    "schema, row",
    [
        ("id long, messages array<struct<role:string,content:string>>", (1, [("user", "q"), ("assistant", "a")])),
        ("id long, conversations array<struct<from:string,value:string>>", (1, [("human", "q"), ("gpt", "a")])),
        ("id long, instruction string, input string, output string, extra int", (1, "q", None, "a", 3)),
        ("id long, prompt string, completion string, response string", (1, "q", None, "a")),
    ],
)
def test_layouts_become_the_same_turns(spark, schema, row):
    (found,) = chat.canonical_turns(spark.createDataFrame([row], schema)).collect()
    assert [tuple(t) for t in found.turns] == [("user", "q"), ("assistant", "a")]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, 10 + i % 90, "big" if i % 3 else f"s{i % 4}") for i in range(6000)] + [(None, 0, None), (7, 50, None)]
    table = spark.createDataFrame(rows, "doc_id long, size long, source string")
    mix = mixing.mix_sources(table, block_words=32)
    taken = mix.pieces.groupBy("_pm_row").agg(F.sum("words").alias("taken"))
    per = mix.documents.join(taken, "_pm_row", "left").na.fill(0, ["taken"])
    assert per.where("taken > 3 * size").isEmpty() and per.count() == len(rows)
    for r in per.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= max(48, 0.02 * r.target)


def test_mixed_texts_come_from_their_documents(docs):
    whole = {r.text for r in docs.collect()}
    for r in mixing.mixed_documents(docs).collect():
        assert r.text in whole or all(w in " ".join(t for t in whole if t) for w in r.text.split()[:20])


def test_shards_are_gapless_and_stable(docs):
    rows = sharding.shard_report(docs).collect()
    assert len(rows) == docs.count() and all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_weighted_shards_follow_their_weights(spark):
    counts = spark.range(20_000).groupBy(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s")).count().collect()
    assert abs({r.s: r["count"] for r in counts}[1] / 20_000 - 0.75) < 0.02


def test_token_files_hold_every_document(spark, docs, tmp_path):
    import os
    from pathlib import Path

    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer, start = Tokenizer.from_str(definition), 0
    found = sorted(map(tuple, tokens.token_report(docs, str(tmp_path / "t"), definition, 2).collect()), key=lambda r: r[1])
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    assert len(found) == len(texts)
    for (known, doc_id, text), row in zip(texts, found):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert row == (doc_id if known else None, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_perfect_hash_fills_every_slot():
    place, check = np.random.default_rng(1).integers(1, 1 << 63, (2, 3000), dtype=np.uint64)
    pilots = tokens.perfect_hash(place, check)
    assert sorted(tokens._slots(place, check, pilots[tokens._group(check, 3000)], 3000)) == list(range(3000))


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(2)
    a, b = made_up_text(rng, 300), made_up_text(rng, 300)
    rows = [(1, a, a[:1400] + b[:200], b), (2, a, a, b), (3, None, "", ""), (4, "é", "é", a)]
    one, two, three, four = sorted(fingerprints.edit_report(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")).collect())
    assert one.near_edited > one.near_next + 0.3 and two.near_edited == 1 == three.near_next == four.near_edited
    assert one.fingerprint == two.fingerprint


def test_page_text_keeps_layout():
    page = """<style>.x{display:none}</style><p>One<p>Two <b>bold</b>\n text<ul><li>a<li>b<ol><li>c</ol></ul><i class=x>no</i>
    <table><tr><th>Name<th>N<tr><td>Al<td>1</table><p hidden>no</p>&amp; end<script>no</script>"""
    assert html.visible_text(page) == "One\n\nTwo bold text\n\n- a\n- b\n  1. c\n\nName  N\nAl    1\n\n& end"
    assert html.visible_text("") == "" and html.visible_text("<div>" * 3000 + "deep") == "deep"


def test_tables_keep_text_beside_and_around_their_cells():
    page = "<table><tr><td>a<td>b</tr><tr><form><td>c</td><td>d</td></form></tr><tr>stray<td>e</tr><tbody>loose<td>f<td>g</tbody></table>"
    assert html.visible_text(page) == "stray\nloose\na  b\nc  d\ne\nf  g"


@pytest.mark.parametrize(
    "condition, shown",
    [("print", True), ("screen and (max-width: 600px)", True), ("(width<40em)", True), ("not screen", True), ("screen", False), ("print, (min-width:768px)", False), ("not print", False)],
)
def test_only_styles_for_a_normal_screen_hide_text(condition, shown):
    rule, page = ".menu{display:none}", "<p class=menu>Menu</p><p class=x>no</p>end"
    for style in (f"<style>@media {condition}{{.a{{color:red}}{rule}}} .x{{display:none}}</style>", f"<style>.x{{display:none}}</style><style media='{condition}'>{rule}</style>"):
        assert html.visible_text(style + page) == ("Menu\n\nend" if shown else "end")


def test_rare_and_shared_letters_weigh_as_kneser_ney_says():
    """A stem that many toxic texts hold outweighs one that a single toxic text holds."""
    words = {"^zorkel$": (40, 0), "^mibbut$": (1, 0), "^garden$": (40, 400), "^warden$": (3, 300), "^mutter$": (5, 380)}
    counts = {}
    for word, (toxic, ordinary) in words.items():
        for end in range(2, len(word) + 1):
            for size in range(1, min(end, toxicity.ORDER) + 1):
                t, o = counts.get(word[end - size : end], (0, 0))
                counts[word[end - size : end]] = (t + toxic, o + ordinary)
    model = toxicity.fit_letters(counts)
    scores = {w: model.word(w) for w in ("zorkel", "zorkels", "mibbut", "garden", "mutter")}
    assert scores["zorkel"] > scores["zorkels"] > scores["mibbut"] > 0 > scores["mutter"]


def test_toxicity_of_held_out_words(spark):
    """Made-up insults share a stem; endings not seen in training must still be recognised."""
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, 60) + (f" zuvk{made_up_text(rng, 1)} zuvk{made_up_text(rng, 1)}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_report(table.drop("toxic"), table.drop("text")).collect()}
    held = [(found[i].predicted, y) for i, _, y in rows if found[i].held_out]
    assert np.mean([p == y for p, y in held]) > 0.95 and found[900].predicted == 0 and len(found) == 602
    assert toxicity.toxicity_report(table.drop("toxic"), table.drop("text").limit(0)).where("predicted = 1").isEmpty()


def test_many_mild_words_make_a_text_toxic(spark):
    """Made-up texts: all hold two words of a stem, toxic ones hold eight."""
    rng = random.Random(9)
    rows = [(i, " ".join([made_up_text(rng, 60), *(f"zuvk{made_up_text(rng, 1)}" for _ in range(2 if i % 4 else 8))]), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_report(table.drop("toxic"), table.drop("text")).collect()}
    held = [(found[i].predicted, y) for i, _, y in rows if found[i].held_out]
    assert np.mean([p == y for p, y in held]) > 0.95


def test_letter_counts_grow_with_the_labelled_documents(spark, monkeypatch):
    """All but the bounded sample that places the curve are counted, however many there are."""
    fit, seen = toxicity.fit_letters, {}
    monkeypatch.setattr(toxicity, "fit_letters", lambda counts: seen.update(counts) or fit(counts))
    ids = spark.range(40_000).select(F.col("id").alias("doc_id"))
    toxicity.fit_toxicity(ids.withColumn("text", F.lit("abc")), ids.withColumn("toxic", F.col("doc_id") % 9 == 0))
    assert 34_000 < sum(seen["^a"]) < 36_000


def test_languages_of_held_out_documents(spark):
    rng = random.Random(7)
    rows = [(i, made_up_text(rng, 60, "abcdefg" if i % 2 else "defghijkß"), f"l{i % 2}") for i in range(300)]
    table = spark.createDataFrame([*rows, (900, "12 34", "l1"), (901, None, "l1"), (902, "abc", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.language_report(table).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if found[i].held_out]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_leaks_are_found_and_clean_documents_kept(spark):
    rng = random.Random(8)
    items = [made_up_text(rng, n) for n in (15, 40, 70)]
    changed = items[1].split()
    changed[5] = "other"
    texts = [made_up_text(rng, 90) + " " + x + " " + made_up_text(rng, 50) for x in (items[0], " ".join(changed), items[2], "")]
    table = spark.createDataFrame([*enumerate(texts), (9, None), (10, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert {r.doc_id for r in decontamination.without_leaks(table, benchmark).collect()} == {3, 9, 10}


def test_reworded_passages_are_leaks_and_short_items_are_not(spark):
    """Made-up passages with every third word replaced; an item of one word is found only where it stands alone."""
    rng = random.Random(9)
    items = [made_up_text(rng, 30) for _ in range(40)]
    texts = []
    for item in items:
        words = item.split()
        words[::3] = made_up_text(rng, 10).split()
        texts.append(made_up_text(rng, 100) + " " + " ".join(words) + " yes " + made_up_text(rng, 60))
    texts += ["Yes", *(made_up_text(rng, 200) + " yes" for _ in range(20))]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate([*items, "yes"])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert (40, 40) in found and all(doc == item for doc, item in found)
    assert len(found) >= 0.9 * 41


def test_decomposition_finds_the_directions_of_a_low_rank_table(spark):
    rng = np.random.default_rng(2)
    table = rng.standard_normal((50, 4)) @ rng.standard_normal((4, 70))
    row, column = np.indices(table.shape)
    rows = zip(row.ravel().tolist(), column.ravel().tolist(), table.ravel().tolist())
    entries = spark.createDataFrame(list(rows), "passage long, term long, weight double")
    vectors, values = decontamination.decompose(entries, *table.shape, rank=8)
    assert np.allclose(np.sort(values)[::-1], np.linalg.svd(table)[1][:4], rtol=1e-3)
    assert vectors.shape == (70, 4)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-3)
    assert np.allclose(table @ vectors @ vectors.T, table, atol=1e-2)


def test_tables_keep_columns_under_spanning_cells_and_lists_their_numbers():
    table = (
        "<table><tr><th colspan=2>Both names<th>Age<tr><td rowspan=2>Al<td>B<td>3<tr><td>Cy<td>40"
        "<tr><td colspan=3>a note that is wider than all columns</table>"
    )
    assert html.visible_text(table).splitlines() == [
        "Both names  Age", "Al  B       3", "    Cy      40", "a note that is wider than all columns",
    ]
    assert html.visible_text("<ol start=5><li>a<li>b<li value=9>c<li>d</ol>") == "5. a\n6. b\n9. c\n10. d"


def test_mix_returns_columns_named_like_its_own(spark):
    rows = [(k, "a b c", "s", 99, "mine", 7.5) for k in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target string, `a.b` double")
    found = mixing.mixed_documents(table)
    assert found.schema.names == table.schema.names
    assert sorted(map(tuple, found.collect())) == rows


def test_numbers_in_small_type_are_no_letters():
    assert not any(map(language.has_letter, ("² ½ 12 _", "", "Ⅷ")))
    assert all(map(language.has_letter, ("1 é", "語")))


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (
        neardup.near_duplicates(none), mixing.mix_report(none), mixing.mixed_documents(none), sharding.shard_report(none),
        toxicity.toxicity_report(none, labels), language.language_report(none), decontamination.find_leaks(none, benchmark),
    ):
        assert found.isEmpty()
