"""Whole-table results against plain Python over small tables. All rows are made up for the test, credentials included."""

import hashlib
import os
import random
import re
import zlib

import pytest
import sentencepiece

from tickerlake.llm import queries
from tickerlake.sources.tables import table_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def made_up_texts():
    rng = random.Random(8)
    sentence = lambda n: " ".join(rng.choice("the a red blue fox dog ran far away home now then #1 é 東京 <b>".split()) for _ in range(n))
    passage, long = " ".join(f"w{i}" for i in range(30)), " ".join(f"v{i}" for i in range(60))
    odd = [None, "", " \n\t ", "one", "one two", "One TWO", "a b c\x00d", "same line\nsame line\n\n\nsame line \nsame line", "x " * 80, long, long + " more", long.upper()]
    secrets = ['password = "hunter22" token:abc api_key=Zz9+/_.=-q', "AKIA" + "A1" * 9 + " " + "0af9" * 7, "é SECRET: " + "deadbeef" * 4, "passwd passwd=123456secret=abcdefg", "AKIA12"]
    return odd + secrets + [f"{sentence(rng.randrange(40))} {passage} {sentence(5)}" for _ in range(6)] + [sentence(rng.randrange(1, 90)) for _ in range(60)]


TEXTS = dict(enumerate(made_up_texts(), 3))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", [None, "web", "books"][i % 3], 0) for i, text in TEXTS.items()]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(table_path(folder, "documents"))
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in TEXTS if i % 4], "doc_id long, quality int, toxic int").write.parquet(table_path(folder, "labels"))
    return folder


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def test_quality_measurements(spark, base):
    for i, r in by_id(queries.judge_quality_rules(spark, base)).items():
        text = TEXTS[i] or ""
        words, lines = WORD.findall(text), text.split("\n")
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        duplicates = sum(bool(WORD.search(line)) and line in lines[:j] for j, line in enumerate(lines))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated), failed)
        assert not (r.kept and failed)


def test_piece_digests(spark, base):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    for i, r in by_id(queries.encode_and_decode(spark, base)).items():
        ids = library.encode(TEXTS[i] or "", add_eos=True)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_secret_spans(spark, base):
    for i, r in by_id(queries.locate_secrets(spark, base)).items():
        found = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
                 for m in pattern.finditer(TEXTS[i] or "") if len(m[group]) >= least]
        spans = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(f[2] == kind for f in found) for kind in SECRETS)
        assert r.base_sha256 == sha(",".join(spans)) and set(spans) <= set(r.spans.split(","))


def test_near_duplicate_groups(spark, base):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()

    sets, group = {i: shingles(t) for i, t in TEXTS.items()}, {i: i for i in TEXTS}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) < len(group)
    got = by_id(queries.group_near_duplicates(spark, base))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in TEXTS}


def test_repeated_passages(spark, base):
    seen, got, removed = set(), by_id(queries.cut_repeated_passages(spark, base)), 0
    for i, text in sorted(TEXTS.items()):
        words, gone = WORD.findall(text or ""), set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        removed += len(gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(words), len(gone), sha(" ".join(w for j, w in enumerate(words) if j not in gone)))
    assert removed > 100


def test_mix_takes_from_every_source(spark, base):
    got = by_id(queries.mix_documents(spark, base))
    assert {i: r.size for i, r in got.items()} == {i: len(WORD.findall(t or "")) for i, t in TEXTS.items()}
    assert sum({r.source: r.target for r in got.values()}.values()) == pytest.approx(sum(r.size for r in got.values()))
    assert all(0 <= r.taken <= 3 * r.size for r in got.values())


@pytest.mark.parametrize("rate, folds, held", [(queries.rate_toxicity, 5, 0), (queries.rate_quality, 3, 1)])
def test_classifiers_score_every_document(spark, base, rate, folds, held):
    for i, r in by_id(rate(spark, base)).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_archived_pages(spark, tmp_path):
    shared, short = "<p>é</p>" * 150, "x" * 999
    pages = {1: shared, 2: None, 3: shared, 4: "", 5: short, 6: short, 7: shared + " ", 8: shared}
    rows = [(i, f"http://site{i % 3}.example/{i}", html) for i, html in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(table_path(str(tmp_path), "pages"))
    payload = {i: (html or "").encode() for i, html in pages.items()}
    kinds = {1: ("revisit", 8), 3: ("revisit", 8)}
    got = {tuple(r)[:5] for r in queries.archive_pages(spark, str(tmp_path)).collect()}
    assert got == {(i, len(p), hashlib.sha1(p).hexdigest(), *kinds.get(i, ("response", None))) for i, p in payload.items()}


def test_nearest_vectors(spark, tmp_path):
    rng = random.Random(2)
    vectors = {i: [rng.choice([-1.0, -0.126, 0.0, 0.25, 0.7]) for _ in range(4)] for i in range(1, 160)}
    vectors |= {50: None, 7: [1.0, None, 1.0, 1.0], 8: [float("nan")] * 4, 9: [float("inf"), 1.0, 1.0, 1.0], 200: vectors[100]}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(table_path(str(tmp_path), "embeddings"))
    single = lambda x: {-0.126: -33, 0.7: 179}.get(x, int(256 * x))
    whole = {i: [single(x) for x in v] for i, v in vectors.items() if i not in (7, 8, 9, 50)}
    expected = set()
    for q in (100, 150, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = queries.nearest_vectors(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == 15 and set(map(tuple, got)) == expected
