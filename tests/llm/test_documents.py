"""Operators on documents: answers worked out by brute force on small invented texts,
and defined results for odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from keyrank.llm.decontamination import drop_leaks, find_leaks
from keyrank.llm.line_quality import fit_lines, fit_quality, forward_backward, quality
from keyrank.llm.near_duplicates import band_width, least_matches, near_duplicates
from keyrank.llm.packing import ByteLevelEncoder, pack_documents, plan_sequences
from keyrank.llm.site_lines import drop_boilerplate
from keyrank.llm.suffix_index import drop_repeats
from keyrank.llm.toxicity import fit_severity, severity

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def _words(rnd, n):
    return [f"{rnd.choice('bcdfgklmnprst')}{rnd.choice('aeiou')}{rnd.choice('lmnrst')}{rnd.randint(0, 99)}" for _ in range(n)]


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: originals, edited copies, exact copies, and odd ones."""
    rnd = random.Random(3)
    texts = [None, "", " \t\n", "two words", "Two  WORDS", "same " * 400]
    for _ in range(12):
        words = _words(rnd, 120)
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 3, 4, 6, 12):
            changed = list(words)
            for place in rnd.sample(range(120), edits):
                changed[place] = "edited" + str(rnd.randint(0, 9999))
            texts.append(" ".join(changed))
    rnd.shuffle(texts)
    return texts


def test_near_duplicate_components_equal_brute_force(spark, copies):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())

    sets = [shingles(t) for t in copies]
    root = list(range(len(copies)))
    for _ in copies:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and sets[b] and 100 * len(x & sets[b]) >= 85 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates(_docs(spark, copies), shingle_words=3, similarity=0.85).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_pruning_bounds():
    assert band_width(0.85, 1e-6) == 5 and band_width(0.8, 1e-6) == 4
    bounds = least_matches(0.85, 1e-6)
    assert bounds == sorted(bounds) and bounds[-1] < 0.85 * 120


def test_repeated_passages_equal_brute_force(spark, copies):
    passage = "this made-up passage of more than one hundred bytes is repeated over and over, with changing surroundings; " * 2
    texts = [*copies[:40], "ä" + passage + "x", passage, "y" + passage[7:] + passage[:150], "é" * 300, passage]
    seen, want = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        runs = len(re.findall(b"\1+", bytes(gone)))
        want.append((i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    for batches in (1, 2, 5):
        got = drop_repeats(_docs(spark, texts), batches=batches).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_token_ids_are_those_of_the_tokenizer():
    theirs, ours = Tokenizer.from_file(TOKENIZER), ByteLevelEncoder(TOKENIZER)
    end = "<|endoftext|>"
    marked = (end, f"{end} a", f"a  {end}  b", f"x{end}{end}y \n{end}", f"<|endoftext| {end[:-1]}")
    for text in ("", " ", "a  b", "a   b\n\n  c ", "a\n \nb", "it's 12 o'clock!!", "größer 漢字 x　y", "z" * 3000, " " * 1_200_000 + "a", *marked):
        assert ours.encode(text) == np.array(theirs.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_added_tokens_take_in_spaces_and_stand_alone_as_the_file_says(tmp_path):
    theirs = Tokenizer.from_file(TOKENIZER)
    theirs.add_tokens([AddedToken("<l>", lstrip=True), AddedToken("<r>", rstrip=True), AddedToken("word", single_word=True), AddedToken("<r>>")])
    theirs.save(str(tmp_path / "more.json"))
    ours = ByteLevelEncoder(str(tmp_path / "more.json"))
    for text in ("a  <l>  b", "a  <r>  b", "a <r>> b", "a word, words sword word", "<r> <l> x", "wordword word"):
        assert ours.encode(text) == np.array(theirs.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_plan_uses_every_piece_once_and_fills_exactly_where_it_can():
    rnd = random.Random(5)
    counts = {length: rnd.randint(1, 30) for length in rnd.sample(range(1, 101), 60)}
    used: dict[int, int] = {}
    plan = plan_sequences(counts, 100)
    for parts, times in plan:
        assert sum(parts) <= 100 and times > 0
        for p in parts:
            used[p] = used.get(p, 0) + times
    assert used == counts
    least = -(-sum(k * n for k, n in counts.items()) // 100)
    assert sum(times for _, times in plan) <= least * 1.08
    assert sum(t for _, t in plan_sequences({60: 5, 40: 5, 50: 4, 30: 2, 10: 2}, 100)) == 8


def test_packed_pieces_fill_sequences_without_gaps(spark, copies):
    rows = pack_documents(_docs(spark, copies), TOKENIZER, end_id=2, capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    encoder = ByteLevelEncoder(TOKENIZER)
    for i, text in enumerate(copies):
        parts = sorted(by_doc[i], key=lambda r: r.piece)
        assert b"".join(bytes(r.token_ids) for r in parts) == encoder.encode(text or "") + b"\2\0\0\0"
        assert all(r.length == 256 for r in parts[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_leaks_are_found_with_other_parameters_only_if_slots_agree(spark):
    item = "a train leaves Paris at 9 and travels 120 km before Paris time 9 is called again by the tired guard of the line"
    other = "the quiet river carries small boats past the old mill while children count the ducks near the wooden bridge"
    changed = item.replace("Paris", "Rome").replace("9", "7").replace("120 km", "80 miles")
    broken = item.replace("Paris", "Rome", 1).replace("9", "7", 1)
    docs = _docs(spark, ["Before that. " + item + " Afterwards.", changed, broken, other[:60], "x " + other, None, "", item * 2])
    bench = spark.createDataFrame([(1, item), (2, other), (2, other), (3, None), (4, "too short"), (None, other)], "item_id long, text string")
    leaks = find_leaks(docs, bench)
    assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(0, 1), (1, 1), (4, 2), (7, 1)]
    assert sorted(r.doc_id for r in drop_leaks(docs, leaks).collect()) == [2, 3, 5, 6]


def test_short_and_numeric_questions_are_found_word_for_word(spark):
    numbers = " ".join(str(i * i) for i in range(40))
    bench = ["Who wrote Hamlet?", "Compute 12 * 7 + 3 - 5 + 9", numbers, "What is the capital of France?", "Why?", "+ - *", "", None]
    texts = [
        "Quiz: who wrote Hamlet? Nobody knows.",
        "Task: Compute 12 * 7 + 3 - 5 + 9 now",
        "Compute 12 * 7 + 3 - 5 + 8, or compute 12 and 7",
        f"Squares {numbers} and so on",
        "Squares " + numbers.replace(" 400 ", " 401 "),
        "Question: What is the capital of France? Paris.",
        "Hamlet wrote: who? + - *",
        "why",
        "",
        None,
    ]
    leaks = find_leaks(_docs(spark, texts), spark.createDataFrame(list(enumerate(bench)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(0, 0), (1, 1), (3, 2), (5, 3), (7, 4)]
    assert all(r.n_windows == r.item_windows for r in leaks)


def test_boilerplate_goes_and_copied_pages_do_not_count(spark):
    texts = [f"Menu\nown line {i}\n\nown line {i}" for i in range(30)] + ["copied page\nits text"] * 20 + [None, "Menu", ""]
    got = {r.doc_id: r for r in drop_boilerplate(_docs(spark, texts)).collect()}
    assert got[3].text == "own line 3\n\nown line 3" and got[3].n_lines_removed == 1
    assert got[30].text == "copied page\nits text" and got[50].text is None and got[51].text == "" and got[52].text == ""
    elsewhere = _docs(spark, texts, source=None)
    assert {r.text for r in drop_boilerplate(elsewhere).collect()} == set(texts)


def test_boilerplate_goes_from_sites_of_every_size(spark):
    docs = None
    for pages in (2, 5, 7, 9, 50, 100):
        shared = max(3, pages // 20 + 1)
        texts = [f"own line {i}" + "\nfooter" * (i < shared) + "\nrare" * (i < pages // 20) for i in range(pages)]
        site = _docs(spark, texts, source=f"{pages} pages")
        docs = site if docs is None else docs.union(site)
    for r in drop_boilerplate(docs).collect():
        pages = int(r.source.split()[0])
        # Of two pages neither can tell whether a line they share belongs to the site.
        footer = "\nfooter" * (pages == 2)
        assert r.text == f"own line {r.doc_id}" + footer + "\nrare" * (r.doc_id < pages // 20), r.source
        assert r.n_lines_removed == (pages > 2 and r.doc_id < max(3, pages // 20 + 1)), r.source


def test_severity_orders_grades_and_leaves_clean_texts_alone(spark):
    # Made-up words stand for insults.
    rnd, bad = random.Random(9), ["zug", "vrok", "plif", "grunk"]
    texts, toxic = [], []
    for i in range(600):
        words, n = _words(rnd, 40), rnd.randint(1, 4) if i % 5 == 0 else 0
        texts.append(" ".join(words + rnd.sample(bad, n)))
        toxic.append(int(n > 0))
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 400] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = fit_severity(docs, labels)
    assert model.thresholds == sorted(model.thresholds)
    got = {r.doc_id: r for r in severity(docs, model).collect()}
    assert np.mean([got[i].toxic == bool(toxic[i]) for i in range(400, 600)]) > 0.97
    one, all_ = severity(_docs(spark, ["nice zug", "zug vrok plif grunk"]), model).orderBy("doc_id").collect()
    assert one.expected_severity < all_.expected_severity


def test_chain_marginals_equal_enumeration():
    odds, stay = np.array([0.4, -1.0, 2.0, 0.3, -0.7]), 0.8
    good, same = forward_backward(odds, np.array([3, 2]), stay)
    for first, last in ((0, 3), (3, 5)):
        n, total, sums, pairs = last - first, 0.0, np.zeros(last - first), np.zeros(last - first - 1)
        for state in np.ndindex(*[2] * n):
            y = np.array(state)
            weight = np.exp(odds[first:last] @ y + stay * (y[1:] == y[:-1]).sum())
            total += weight
            sums += weight * y
            pairs += weight * (y[1:] == y[:-1])
        assert np.allclose(good[first:last], sums / total)
        assert np.allclose(same[first - (first > 0) : last - 1 - (first > 0)], pairs / total)


def test_quality_on_held_out_documents(spark, tables):
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = quality(docs, fit_quality(docs, labels))
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93
    assert scored.count() == docs.count()
    assert fit_lines([b"good words here."], np.array([True])).scores([b"", b"x"]).shape == (2,)


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    bench = spark.createDataFrame([], "item_id long, text string")
    runs = {
        "near": lambda d: near_duplicates(d),
        "repeats": lambda d: drop_repeats(d),
        "pack": lambda d: pack_documents(d, TOKENIZER, 2, 64),
        "leaks": lambda d: find_leaks(d, bench),
        "lines": lambda d: drop_boilerplate(d),
        "severity": lambda d: severity(d, fit_severity(d, labels)),
        "quality": lambda d: quality(d, fit_quality(d, labels)),
    }
    odd = _docs(spark, [None, "", "text of a row", "text of a row"]).union(spark.createDataFrame([(None, "text", None, None, None)], DOCS))
    for name in ("component", "band", "signature", "length", "piece", "window", "words", "line", "page", "site", "toxic", "score", "ranges"):
        odd = odd.withColumn(name, F.lit("clash"))
    for name, run in runs.items():
        assert run(empty).count() == 0, name
        assert run(odd).count() == (0 if name == "leaks" else 5), name
    assert hashlib.sha256(b"").hexdigest() == empty.agg(F.sha2(F.lit(b""), 256)).first()[0]
