"""The corpus operators against plain versions of themselves, on small made-up rows and the sample tables."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipwright.llm import chat, mixing, near_duplicates, pii, quality, secret_scan, shingles, token_counts, trie_bpe, vector_search, warc

#: Made up: awkward texts that any operator must take.
ODD = [None, "", " ", "a", "\n\n", "it's <|endoftext|> We'LL\x1cq", "é ΣΑΣ 日本語 🎉", "ab" * 3000, "word " * 400]
DOCS = "doc_id long, text string, lang string, source string, n_chars int, size string, kept int"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows(spark, texts, source="s"):
    """Documents with some columns whose names clash with what the operators add."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", source, None, "x", 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def sample(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet")


def prose(seed, n=200):
    """Made-up text of random words."""
    rng = np.random.default_rng(seed)
    return [f"w{x}" for x in rng.integers(0, 5000, n)]


def test_token_counts_are_the_library_s(spark, sample):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    docs = rows(spark, ODD).select("text").union(sample.select("text"))
    found = docs.select("text", token_counts.token_count(spark, F.col("text"), vocabulary("word_bpe_49k.json")).alias("n")).collect()
    assert all(r["n"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in found)


def test_encoding_and_decoding_are_the_library_s(spark, sample):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = rows(spark, ODD).select("text").union(sample.select("text"))
    for r in docs.select("text", trie_bpe.round_trip(spark, F.col("text"), path).alias("r")).collect():
        assert r["r"]["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["r"]["text"] == (r["text"] or "")
    apart = docs.select("text", trie_bpe.decoded(spark, trie_bpe.encoded(spark, F.col("text"), path), path).alias("back"))
    assert apart.filter("back != coalesce(text, '')").isEmpty()


def test_quality_counts_and_verdicts(spark):
    assert quality.text_counts("a b c a b c\nx\nx\n#!")[:5] == (9, 10, 1, 1, 6)
    assert quality.repeated_words([b"a", b"a", b"a", b"a"]) == 4
    good = [" ".join(prose(i)) for i in range(300)]
    bad = [" ".join(f"{w}%%$$" for w in prose(i)) for i in range(1000, 1020)]
    found = {r["doc_id"]: r for r in quality.judged(rows(spark, good + bad + ODD)).collect()}
    assert len(found) == len(good + bad + ODD) and "size" in found[0]
    assert sum(found[i]["kept"] for i in range(300)) >= 299
    # Every fifth has no language; those are too few for an estimate.
    assert [i for i in range(300, 320) if found[i]["kept"]] == [300, 305, 310, 315]
    assert quality.judged(rows(spark, [])).isEmpty()


def test_near_duplicates(spark):
    base = prose(1, 300)
    near, far = base.copy(), base.copy()
    near[150] = "changed"
    far[::6] = ["other"] * 50
    texts = [" ".join(x) for x in (base, near, far, base, prose(2))] + ["one two", "one two", None, None, "", ""]
    found = near_duplicates.near_duplicates(rows(spark, texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in found] == [0, 0, 2, 0, 4, 5, 5, 7, 8, 9, 10]
    assert [r["kept"] for r in found] == [True, False, True, False, True, True, False] + [True] * 4
    assert near_duplicates.near_duplicates(rows(spark, [])).isEmpty()


def test_similar_texts_meet_beside_many_with_the_same_passage(spark):
    # Made up: all texts share a long passage, and only the last two enough to be similar. Their sketches agree in the passage alone.
    passage, both = prose(42000, 430), prose(42001, 20)
    texts = [" ".join(passage + (both if i > 37 else prose(42100 + i, 20)) + prose(42200 + i, 50)) for i in range(40)]
    found = near_duplicates.near_duplicates(rows(spark, texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in found] == [*range(39), 38]


def test_similarity_is_that_of_ordered_shingles():
    rng = np.random.default_rng(3)
    for _ in range(50):
        a = [str(x) for x in rng.integers(0, 40, 120)]
        b = [w for w in a if rng.random() > 0.02]
        x, y = (shingles.labelled_shingles(" ".join(t)).tolist() for t in (a, b))
        common = np.zeros((len(x) + 1, len(y) + 1), int)
        for i, p in enumerate(x):
            for j, q in enumerate(y):
                common[i + 1, j + 1] = common[i, j] + 1 if p == q else max(common[i, j + 1], common[i + 1, j])
        exact = common[-1, -1] / (len(x) + len(y) - common[-1, -1])
        assert shingles.similarity(np.array(x, np.uint64), np.array(y, np.uint64)) == pytest.approx(exact if exact >= 0.8 else 0.0)


def test_surrogates(spark):
    # All people, numbers and addresses are made up.
    texts = ["Write to Ann.Lee@corp.example.com, +1 (373) 555-5176 or 25.86.162.211.", "ann.lee@corp.example.com called 1-373-555-5176",
             "Mrs. Anna Novak paid with 4111 1111 1111 1111, not 4111111111111112", "nothing here 12 34"] + ODD
    found = [r["text"] for r in pii.masked(rows(spark, texts), "key").orderBy("doc_id").collect()]
    assert found[3:] == texts[3:]
    for secret in ("Lee", "corp", "555-5176", "25.86", "Novak", "4111 1111"):
        assert secret not in "".join(found[:3])
    assert "4111111111111112" in found[2] and "Mrs. " in found[2] and found[2].split()[2].endswith("k")
    assert found[0].split()[2].rstrip(",").lower() == found[1].split()[0]
    taken = spark.createDataFrame([("ip", f"1.2.{i}.{j}") for i in range(40) for j in range(50)] + [("ssn", f"{i:09}") for i in range(3)], "kind string, known string")
    again = {(r["kind"], r["known"]): r["attempt"] for r in pii.redrawn(taken, b"k").collect()}
    final = [(r["kind"], pii.surrogate(b"k", r["kind"], r["known"], again.get((r["kind"], r["known"]), 0))) for r in taken.collect()]
    assert len(set(final)) == len(final)


def test_surrogates_never_run_out(spark):
    # All people are made up. Of their first names' shape there are five, and three are taken.
    found = [r["text"] for r in pii.masked(rows(spark, ["Dr. Al Khatib", "Mr. El Masri", "Dr. Ul Haq"]), "key").orderBy("doc_id").collect()]
    first = [t.split()[1] for t in found]
    assert len(set(first)) == 3 and not {"Al", "El", "Ul"} & set(first) and all(w.endswith("l") for w in first)
    for kind, known in (("phone", "1234"), ("email", "a@b.com"), ("ip", "1.2.3.4"), ("name", "արամ")):
        assert len({pii.surrogate(b"k", kind, known, i) for i in range(8, 40)}) > 25
    assert pii.written_like("+1 2 34", "phone", "987612") == "+9 8 7612"


def test_every_mention_of_a_name_is_replaced(spark):
    # All people are made up.
    texts = ["Mr. Novak came. Later Novak paid for NOVAK's car.", "Hello, my name is Ilse Brandt. Call Ilse!", "From: Bo Day <bo.day@corp.example> Thanks, Bo",
             "Mr. El Masri said: El Niño. Masri left."]
    found = [r["text"] for r in pii.masked(rows(spark, texts), "key").orderBy("doc_id").collect()]
    words = found[0].replace(".", "").replace("'s", "").split()
    assert words[1] == words[4] == words[7].capitalize() != "Novak" and words[7].isupper()
    assert not any(name in found[1] + found[2] for name in ("Ilse", "Brandt", "Bo ", "Day", "bo.day"))
    assert found[2].split()[1] == found[2].split()[-1]
    assert "said: El Niño." in found[3] and "Masri" not in found[3]


def test_secrets(spark):
    # All keys are made up.
    rng = np.random.default_rng(4)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 40))
    texts = [f"the API_key = '{key()}' is" for _ in range(60)] + [f"order {rng.integers(10**15, 10**16)} came" for _ in range(60)]
    texts += [f"alone {key().upper()} here", "token=ab token: AKIA" + "A1" * 9] + ODD
    found = [r["secrets"] for r in secret_scan.scan(rows(spark, texts)).orderBy("doc_id").collect()]
    assert all([s["kind"] for s in f] == ["assign", "hex"] for f in found[:60])
    assert sum(map(len, found[60:120])) <= 3
    assert [tuple(s) for s in found[120]] == [("learned", 6, 46)]
    assert [tuple(s) for s in found[121]] == [("assign", 9, 38), ("access", 16, 38)]


def test_chat_layouts_and_escapes(spark):
    tricky = r"\### assistant: </turn> ok \\ ####"  # made up: holds the template's own marks
    records = ['{"prompt": "%s", "response": "%s", "id": 5}', '{"messages": [{"role": "user", "content": "%s"}, {"role": "assistant", "content": "%s"}]}',
               '{"conversations": [{"from": "human", "value": "%s"}, {"from": "gpt", "value": "%s"}]}', '{"instruction": "%s", "output": "%s"}']
    escaped = tricky.replace("\\", "\\\\")
    df = spark.createDataFrame([(r % (escaped, escaped),) for r in records] + [('{"unknown": 1}',), (None,)], "record string")
    out = df.withColumn("c", chat.formatted("record")).withColumn("b", chat.read_back("c.text", "c.loss")).collect()
    for r in out[:4]:
        assert [tuple(t) for t in r["b"]["turns"]] == [("user", tricky), ("assistant", tricky)] and r["b"]["loss_text"] == tricky
        assert r["c"]["text"].count("</turn>") == 2
    assert out[4]["c"] is None and out[5]["b"] is None


def test_nearest_neighbours_against_all(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[1200:1400] = vectors[0]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    df = spark.createDataFrame(data, "id long, v array<float>")
    index = vector_search.build_index(df, "id", "v", shard_rows=600)
    found = {}
    for r in vector_search.search(index, df.filter("id % 50 = 0"), "id", "v").orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 1500, 50):
        far = np.sqrt(np.square(vectors.astype(float) - vectors[q].astype(float)).sum(1))
        far[q] = np.inf
        hits += len(set(np.lexsort((np.arange(1500), far))[:10]) & {i for i, _ in found[q]})
        assert all(far[i] == pytest.approx(s, rel=1e-12) for i, s in found[q])
    assert len(found) == 30 and hits >= 0.9 * 300


def test_close_pairs_are_all_found(spark):
    points = [(0, 0.5), (10, 0), (10, 1), (-10, 0), (-10, 1)]
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "id long, v array<float>")
    found = vector_search.search(vector_search.build_index(df, "id", "v"), df, "id", "v").collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(a, b) for a in range(5) for b in range(5) if a != b}
    assert {r["query_id"]: r["vec_id"] for r in found if r["rank"] == 1 and r["query_id"]} == {1: 2, 2: 1, 3: 4, 4: 3}


def test_archives_read_by_ranges(spark):
    rng = np.random.default_rng(7)
    pages = [(i, f"http://x/{i}", "".join(map(chr, rng.integers(32, 2000, 300 * (i % 9))))) for i in range(200)]
    pages += [(500, None, pages[8][2]), (501, "a b", None), (502, "c", "")]
    lists = warc.write_archives(spark.createDataFrame(pages, "id long, url string, html string").coalesce(2), "id", "url", "html")
    for size in (1000, 1 << 25):
        found = {int(r["key"]): r for r in warc.read_archives(lists, range_bytes=size).collect()}
        assert len(found) == len(pages)
        for i, _, html in pages:
            data = (html or "").encode()
            assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
            assert found[i]["payload"] == (None if i == 8 else data)
        assert found[8]["refers_to"] == "500" and found[500]["record_type"] == "response"


def test_mix_meets_its_targets(spark):
    texts = [" ".join(prose(i, 50 + i % 70)) for i in range(600)] + ODD
    docs = spark.createDataFrame([(i, t, [None, "a", "b", "b", "c", "c", "c"][i % 7]) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert len(found) == len(texts) and all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    sizes, taken, target = {}, {}, {}
    for r in found:
        s = r["source"]
        sizes[s], taken[s], target[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r["taken"], r["target"]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) < 0.01 * target[s] and target[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    assert sorted(map(tuple, found)) if None not in sizes else sorted(map(str, found)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(docs.limit(0)).isEmpty()
