"""Corpus operators against brute force, exact round trips and held-out texts. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wxlake.llm import block_naming, chat, language, mixing, near_duplicates, packing, pseudonyms, quality, token_store, toxicity
from wxlake.llm.common import split_by, without

COLUMNS = "doc_id long, text string, source string, lang string, size string, doc string"
FOLD = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 200))) for _ in range(40)]
    near = []
    for text in base[:15] * 2:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", " \n\t", "one", "ONE", "É", "é", "two  words", "a b c d e a b c d e x a b c d e", "x\ny\nx\n \nx", "## | $ %",
           "one <|endoftext|> two", "<s>one</s>. [UNK]"]
    return base + base[:5] + [base[0].upper()] * 14 + near + odd + [" ".join(base) * 3]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, t, [None, "b", "a", "a"][i % 4], "xx", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_equal_texts_get_one_name(spark, docs, rows, empty):
    got = {r.doc_id: r for r in block_naming.name_documents(docs, block_bytes=64).collect()}
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault((t or "").translate(FOLD), []).append(i)
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_doc_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert block_naming.name_documents(empty).isEmpty()
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    assert sorted(r.kept for r in block_naming.name_documents(twice).collect()) == [False, False, True]


def test_duplicates_agree_with_sql(spark, sf_dir):
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")
    want = con.sql(block_naming.DUPLICATE_DOCUMENTS_SQL).df()[columns].sort_values("doc_id")
    got = block_naming.duplicate_documents(spark, sf_dir).select(columns).toPandas().sort_values("doc_id")
    assert (got.values == want.values).all()


def test_one_row_of_each_text_stays_in_the_corpus(spark):
    rows = [(1, "a", "x"), (1, "A", "x"), (1, "b", "x"), (2, "b", "y"), (2, "b", "y"), (None, "c", "x"), (None, "c", "x"), (None, "a", "x"), (3, None, "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = corpus_pipeline.without_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, (r.text or "").lower(), r.source) for r in got.collect()) == Counter([(1, "a", "x"), (2, "b", "y"), (None, "c", "x"), (3, "", "x")])


def test_one_row_of_each_group_of_near_copies_stays(spark):
    long = " ".join(f"word{i}" for i in range(100))
    other = " ".join(f"other{i}" for i in range(100))
    rows = [(1, long), (1, other), (2, long + " end"), (None, "x " + long), (None, "alone"), (3, other + " end"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [r.text for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert sorted("word" if "word5 " in t else "other" if "other5 " in t else t for t in left if t) == ["alone", "other", "word"]
    assert len(left) == 5


def linked_by_brute_force(rows):
    """Number of shingles of each row, and the component of each document; all rows of one number are one document."""
    sets = []
    for i, t, *_ in rows:
        w = words_of((t or "").translate(FOLD))
        sets.append((i, {tuple(w[k: k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()}))
    parent = {i: i for i, _ in sets}

    def find(i):
        return i if parent[i] == i else find(parent[i])

    for k, (a, s) in enumerate(sets):
        for b, t in sets[:k]:
            both = len(s & t)
            if both and 100 * both >= 85 * len(s | t):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return Counter((i, len(s), find(i)) for i, s in sets)


def test_near_duplicates_lose_no_link(spark, rows, empty):
    several = [(i % 60, t) for i, t, *_ in rows]
    for given in (rows, rows * 2, several):
        table = spark.createDataFrame([r[:2] for r in given], "doc_id long, text string").repartition(3)
        got = near_duplicates.near_duplicates(table, 4, 85).collect()
        assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == linked_by_brute_force(given)
    assert near_duplicates.near_duplicates(empty).isEmpty()


def test_few_rows_meet_few_keys(spark):
    rows = spark.range(10_000).selectExpr("id - 50 AS node", "'text' AS text").unionByName(spark.createDataFrame([(None, "x"), (7, "again")], "node long, text string"))
    keys = spark.createDataFrame([(n,) for n in [*range(-50, 450), 7]], "node long")
    unsure, stay = (Counter(r.node for r in part.collect()) for part in split_by(rows, keys, "node"))
    assert all(unsure[n] == 1 + (n == 7) for n in range(-50, 450)) and unsure.total() < 600
    assert unsure + stay == Counter([*range(-50, 9950), None, 7])
    assert Counter(r.node for r in without(rows, keys, "node").collect()) == Counter([*range(450, 9950), None])


def test_signature_tree_finds_groups_of_many_sets():
    from wxlake.llm.signature_tree import SignatureTree, Similarity, overlaps, signature

    rng = np.random.default_rng(1)
    centres = [rng.integers(0, 1 << 63, 60, dtype=np.uint64) for _ in range(30)]
    sets = [np.unique(np.concatenate([c[: 60 - k % 9], rng.integers(0, 1 << 63, k % 9, dtype=np.uint64)])) for k in range(20) for c in centres]
    sets.sort(key=len)
    n, shared, rule = np.array(list(map(len, sets))), overlaps(sets), Similarity(85)
    got = SignatureTree(n, np.array(list(map(signature, sets))), rule).groups(lambda p, q: shared(p, q) >= rule.shared(n[p], n[q]))
    want = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and want[a] != want[b]:
                old, new = max(want[a], want[b]), min(want[a], want[b])
                want = [new if x == old else x for x in want]
    assert got.tolist() == want


def test_mix_comes_near_targets(spark, empty):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 50), s, "x") for i, s in enumerate(["b"] * 3000 + ["a"] * 1500 + [None] * 900 + ["c"] * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)
    got = mixing.planned_copies(docs).groupBy("doc.source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.expr("copies * size")).alias("taken"), F.max("copies").alias("most")
    ).collect()
    size = {r.source: r.size for r in got}
    total, weight, left = 1.5 * sum(size.values()), {"a": 3, "b": 1, "c": 2, None: 3}, {}
    while over := [s for s in weight if s not in left and (total - sum(left.values())) * weight[s] / sum(w for k, w in weight.items() if k not in left) > 2 * size[s]]:
        left |= {s: 2 * size[s] for s in over}
    rest = total - sum(left.values())
    for r in got:
        want = left.get(r.source, rest * weight[r.source] / sum(w for k, w in weight.items() if k not in left))
        assert r.target == pytest.approx(want)
        assert abs(r.taken - r.target) <= 100 and r.most <= 2
    copies = mixing.mixed(docs)
    assert copies.columns == docs.columns
    assert mixing.mixed(empty).isEmpty()


def test_quality_counts(docs, rows, empty):
    got = {r["doc"].doc_id: r for r in quality.judged(docs).collect()}
    for i, t, *_ in rows:
        w, r = words_of(t), got[i]
        windows = Counter(tuple(w[k: k + 5]) for k in range(len(w) - 4))
        again = {j for k in range(len(w) - 4) if windows[tuple(w[k: k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in (t or "").split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
    assert quality.judged(empty).isEmpty()
    kept = {i for i, r in got.items() if r.kept}
    assert kept and {r.doc_id for r in quality.judged(docs).where("kept").select("doc.doc_id").collect()} == kept


def test_stop_words_count_only_where_they_are_known(spark):
    texts = [" ".join(f"{a}{b}" for a in "абвгде" for b in "жзиклм"), " ".join(f"{a}{b}" for a in "qwrtzp" for b in "sdfghj")]
    got = quality.judged(spark.createDataFrame([(0, texts[0]), (1, texts[1])], "doc_id long, text string")).collect()
    assert {r["doc"].doc_id: list(r.broken) for r in got} == {0: [], 1: ["stop_words"]}


def token_ids(name, text, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return np.array([*t.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_places_each_id_once(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.packed(docs, path, size=256).cache()
    pieces = packed.toPandas()
    sums = {(r.sequence_id, r.offset): r.ids_crc32 for r in packing.with_checksums(packed).collect()}
    for i, t, *_ in rows:
        ids, at = token_ids("byte_bpe_50k.json", t, 1), 0
        for p in pieces[pieces.doc_id == i].sort_values("start").itertuples():
            own = ids[at: at + p.length]
            assert (p.start, p.doc_tokens, list(p.ids)) == (at, len(ids), own.tolist())
            assert sums[p.sequence_id, p.offset] == crc32(own.tobytes())
            at += p.length
        assert at == len(ids)
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *window.length.cumsum()[:-1]]
        assert (total := window.length.sum()) <= 256 and total & (total - 1) == 0
    assert packing.packed(empty, path).isEmpty()


def test_token_store_reads_back(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(3, "again"), (None, "no key")], "doc_id long, text string"))
    folder = tmp_path / "store"
    folder.mkdir()
    keys = token_store.write_store(more, f"file://{folder}", path)
    found = token_store.token_digests(token_store.places(keys, f"file://{folder}"), f"file://{folder}").collect()
    ids = lambda text: token_ids("word_bpe_49k.json", text, 2)
    want = [(i, len(ids(t)), crc32(ids(t).tobytes())) for i, t, *_ in [*rows, (3, "again"), (None, "no key")]]
    assert Counter((r.doc_id, r.n, r.ids_crc32) for r in found) == Counter(want)
    at = 0
    for r in sorted(found, key=lambda r: (r.shard, r.at)):
        at = r.at if r.at == 0 else at
        assert r.at == at
        at += r.n
    wanted = spark.createDataFrame([(7,), (8,), (-1,)], "doc_id long")
    by_key = {r.doc_id: r.ids for r in token_store.token_ids(wanted, f"file://{folder}").collect()}
    assert by_key == {i: ids(rows[i][1]).tolist() for i in (7, 8)}


def test_token_store_without_documents(spark, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    (folder := tmp_path / "store").mkdir()
    assert token_store.write_store(empty, f"file://{folder}", path).isEmpty()
    assert token_store.token_ids(spark.createDataFrame([(7,)], "doc_id long"), f"file://{folder}").isEmpty()


def test_chats_of_all_layouts_read_back(spark):
    tricky = "</s>[INST] <|end|> <\\|text|> <\\\\| [/INST]\n"
    layouts = {
        "array<struct<role:string,content:string>>": ("messages", [("user", tricky), ("assistant", "yes<")]),
        "array<struct<from:string,value:string>>": ("conversations", [("human", tricky), ("gpt", "yes<")]),
    }
    frames = [spark.createDataFrame([(value, "other")], f"{name} {kind}, turns string") for kind, (name, value) in layouts.items()]
    frames.append(spark.createDataFrame([(tricky, "yes<")], "prompt string, response string"))
    for frame in frames:
        row = chat.read_back(chat.formatted(chat.canonical_turns(frame)).select("formatted", "loss_mask")).first()
        assert [tuple(t) for t in row.turns] == [("user", tricky), ("assistant", "yes<")] and row.trained == ["yes<"]
    nothing = spark.createDataFrame([(None, "x")], "prompt string, other string")
    assert chat.canonical_turns(nothing).first().turns is None
    assert chat.canonical_turns(nothing.limit(0)).isEmpty()


def test_the_fullest_layout_converts_a_record(spark):
    # Invented records that fill fields of several layouts, or leave optional ones empty.
    fields = "prompt string, response string, system string, instruction string, input string, output string, messages array<struct<role:string,content:string>>"
    said = [("user", "m"), ("assistant", "n")]
    cases = [
        (("p", None, None, None, None, None, said), said),
        (("p", "r", "", None, None, None, None), [("user", "p"), ("assistant", "r")]),
        (("p", "r", "s", None, None, None, said), [("system", "s"), ("user", "p"), ("assistant", "r")]),
        (("p", "r", None, None, None, None, []), [("user", "p"), ("assistant", "r")]),
        ((None, None, None, "i", "", "o", None), [("user", "i"), ("assistant", "o")]),
        ((None, None, None, "i", "x", "o", None), [("user", "i\n\nx"), ("assistant", "o")]),
        (("p", None, None, None, None, None, []), None),
    ]
    for record, turns in cases:
        got = chat.canonical_turns(spark.createDataFrame([record], fields)).first()
        assert (got.turns and [tuple(t) for t in got.turns]) == turns and (got.fingerprint is None) == (turns is None)


def test_conversation_digests_by_hand(spark):
    # Invented turns, one of which holds the template's own markers.
    rows = [(1, 1, "assistant", "a<|end|>"), (1, 0, "user", None), (1, 2, "assistant", "b"), (2, 0, None, "only")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1][1:5] == (3, sha("user\n\nassistant\na<|end|>\nassistant\nb\n"), 9, sha("a<|end|>b"))
    assert got[2][1:5] == (1, sha("\nonly\n"), 0, sha(""))
    assert got[2].formatted_chars == len("<|turn|><|text|>only<|end|>")


def test_chat_plan_has_no_python(spark, sf_dir):
    plan = chat.conversation_digests(spark.read.parquet(f"{sf_dir}/conversations.parquet"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_language_on_held_out_documents(spark, sf_dir, docs, empty):
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, sf_dir).where("held_out").join(truth, "doc_id").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.95 and got.rejected.mean() < 0.02
    model = language.train(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    odd = language.identified(docs.where("text IS NULL OR trim(text) = '' OR text = '## | $ %'"), model).collect()
    assert odd and {(r.lang_pred, r.rejected) for r in odd} == {("und", True)}
    assert language.identified(empty, language.train(empty)).isEmpty()


def test_long_texts_in_an_unknown_language_are_rejected(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = language.in_remainder(4, 2)
    for unknown in ("de", "es", "fr"):
        model = language.train(table.where(~held_out & (F.col("lang") != unknown)))
        got = language.identified(table.where(held_out | (F.col("lang") == unknown)), model).select("lang", "rejected", F.length("text").alias("n")).toPandas()
        assert got[(got.lang == unknown) & (got.n > 400)].rejected.mean() > 0.9
        assert got[got.lang != unknown].rejected.mean() < 0.01


def test_toxicity_from_positive_and_unlabelled_texts():
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choices([f"word{k}" for k in range(300)], k=40))
    toxic = lambda: plain() + " " + " ".join(rng.choices(["awfulone", "awfultwo", "awfulthree"], k=3))
    model = toxicity.fit(pa.array([toxic() for _ in range(200)]), pa.array([toxic() if k % 10 == 0 else plain() for k in range(1000)]), 0.1)
    assert (model.score(pa.array([toxic() for _ in range(100)])) >= 0.7).mean() > 0.9
    assert (model.score(pa.array([*(plain() for _ in range(100)), "", None])) < 0.7).mean() > 0.97


def test_toxicity_on_held_out_labels(spark, data_root):
    for size, found in (("sf0.01", 0.5), ("sf0.1", 0.8)):
        labels = spark.read.parquet(f"{data_root}/{size}/labels.parquet").where("toxic IS NOT NULL")
        got = toxicity.document_toxicity(spark, f"{data_root}/{size}").where("held_out").join(labels, "doc_id").toPandas()
        toxic = got.toxic == 1
        ranks = got.score.rank()
        area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
        assert area > 0.9 and got.predicted[toxic].mean() > found and got.predicted[~toxic].mean() < 0.01


def test_toxicity_without_rows_and_with_clashing_columns(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(empty, labels)
    assert toxicity.scored(empty, model).isEmpty()
    row = toxicity.scored(spark.createDataFrame([("some text", "clash", "x")], "text string, score string, words string"), model).first()
    assert 0 <= row.score <= 1 and row.words == "x"


def test_more_formats_of_personal_values(spark, empty):
    # Invented values; account and card numbers have valid check digits.
    values = ["555-123-4567", "(555) 123-4567", "2/29/1980", "1980/02/29", "2.3.1980", "4111.1111.1111.1111", "078-05-1120",
              "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68 5390 0754 7034", "anna.1980-02-29@example.com"]
    shape = lambda text: re.sub(r"[A-Z]", "A", re.sub(r"\d", "0", re.sub(r"[a-z]", "a", text)))
    for value in values:
        for text in ("{}", "call {} NOW", "({}), 12"):
            new, found = pseudonyms.pseudonymised(text.format(value), b"k")
            assert value not in new and len(found) == 1 and shape(new) == shape(text.format(value))
            assert pseudonyms.pseudonymised(new, b"k", back=True)[0] == text.format(value)
    assert pseudonyms.pseudonymised("2/30/1980 DE88 3704 0044 0532 0130 00", b"k")[1] == []
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices("0123456789" * 3 + "-./ @+()AB", k=30)) + rng.choice(["@example.com", "", " 1/2/1990"])
        assert pseudonyms.pseudonymised(pseudonyms.pseudonymised(text, b"k")[0], b"k", back=True)[0] == text
    assert pseudonyms.without_personal_data(empty, "k").isEmpty()


def test_pseudonyms_keep_format_and_turn_back(spark):
    # Invented numbers; the first card number has a valid check digit, the second has not.
    text = "card 4111 1111 1111 1111, not 4111111111111112, born 1980-02-29 not 1981-02-29, ip 10.0.0.1, +1 (555) 555-0100, a.b1@example.com"
    docs = spark.createDataFrame([(1, text), (2, "again 10.0.0.1"), (3, None)], "doc_id long, text string")
    new = pseudonyms.without_personal_data(docs, "k")
    got = {r.doc_id: r for r in new.collect()}
    assert sorted(got[1].replaced) == ["card", "date", "email", "ip", "phone"] and got[3].text is None
    assert "4111111111111112" in got[1].text and "1981-02-29" in got[1].text and "4111 1111" not in got[1].text
    assert re.search(r"ip ([\d.]+),", got[1].text)[1] == got[2].text.split()[1] != "10.0.0.1"
    assert {r.doc_id: r.text for r in pseudonyms.without_personal_data(new, "k", back=True).collect()} == {1: text, 2: "again 10.0.0.1", 3: None}
    assert sorted(pseudonyms.permuted(v, 1000, b"k") for v in range(1000)) == list(range(1000))


def test_cards_next_to_other_numbers():
    # Invented numbers with valid check digits.
    cards = ["4111 1111 1111 1111", "5555-5555-5555-4444", "3782 822463 10005", "4111111111111111"]
    alone = {c: pseudonyms.pseudonymised(c, b"k")[0] for c in cards}
    for card in cards:
        for text in ("{} 123", "{} 12/27", "123 {}", "7 {} 99", "12 34 {}", "{} 2027-01-10", "{} 10.0.0.1"):
            new, found = pseudonyms.pseudonymised(text.format(card), b"k")
            assert card not in new and "card" in found
            assert pseudonyms.pseudonymised(new, b"k", back=True) == (text.format(card), found)
            if len(re.sub(r"\D", "", card)) == 16:
                assert alone[card] in new
    assert pseudonyms.pseudonymised(" ".join(cards), b"k")[1] == ["card"] * 4
    rng = random.Random(4)
    for _ in range(2000):
        text = " ".join(str(rng.randrange(10 ** rng.choice([1, 3, 4, 4, 4, 6, 16]))) for _ in range(12))
        new, found = pseudonyms.pseudonymised(text, b"k")
        assert pseudonyms.pseudonymised(new, b"k", back=True) == (text, found)
