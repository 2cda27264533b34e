"""Operators that read texts with public vocabularies, against plain versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fathomkit.llm import alignment, chunks, fertility, jobs
from fathomkit.session import new_work_dir

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD_TEXTS = [None, "", " ", "  ", "a", " a ", "a  b\n c\t\td \n", "\n\n  x", "Ünïcode é 日本語 テキスト", "don't WE'LL", "<|endoftext|> <s> a</s>",
             "mark ▁ here", "a▁b", "x" * 3000, "word " * 500, "\x00\x1f a  b  c", "1234567 890", "a\r\n b", "🙂 🙃x", "a" + " " * 1500 + "b" + "\n" * 1200]


@pytest.fixture(scope="module")
def plain():
    """Whole texts encoded at once, each token with its bytes."""
    a = Tokenizer.from_file(BYTE_FILE)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = {chr(256 + k): byte for k, byte in enumerate(x for x in range(256) if x not in shown)}

    def both(text):
        if not text:
            return [], []
        ids = a.encode(" " + text, add_special_tokens=False).ids
        first = [(i, bytes(hidden.get(c, ord(c) % 256) for c in a.id_to_token(i))) for i in ids]
        second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                  for i in b.encode(text)]
        spelt = all(b"".join(t for _, t in side) == (" " + text).encode() for side in (first, second))
        return (first, second) if spelt else ([], [])

    return both


def _plain_groups(first, second):
    """Groups of ids between the places where tokens of both sides end."""
    ends = [{sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))} for side in (first, second)]
    groups = [([], []) for _ in ends[0] & ends[1]]
    for which, side in enumerate((first, second)):
        at, k = 0, 0
        for i, token in side:
            groups[k][which].append(i)
            at += len(token)
            k += at in ends[0] and at in ends[1]
    return groups


def _shown(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB'sé1 \n\t.|<>▁日🙂 \r_-"), max_size=30), min_size=1, max_size=4))
def test_alignment_of_any_texts(plain, texts):
    columns = alignment.aligner(BYTE_FILE, PIECE_FILE).align(texts)
    for k, text in enumerate(texts):
        groups = _plain_groups(*plain(text))
        assert columns[4][k] == _shown(groups), text
        assert [c[k] for c in columns[:4]] == [sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups),
                                               sum(len(a) * len(b) for a, b in groups)]


@pytest.mark.parametrize("held", [10, 10_000])
def test_chunks_are_forgotten_without_changing_results(held):
    both = alignment.Aligner(BYTE_FILE, PIECE_FILE)
    both.memory = chunks.ChunkMemory(both._describe, held)
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1], ["a b"]):
        want = alignment.aligner(BYTE_FILE, PIECE_FILE).align(texts)
        assert [list(c) for c in both.align(texts)[:5]] == [list(c) for c in want[:5]]


def _folder(spark, texts):
    folder = new_work_dir(spark, "test-documents")
    rows = [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("sent", [alignment.PAIRS_SENT, 40])
def test_usual_partners_equal_plain_counts(spark, plain, monkeypatch, sent):
    monkeypatch.setattr(alignment, "PAIRS_SENT", sent)
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join(rng.choice(["river", "Überweg", "stones.", "naïvely", "12,5"]) for _ in range(rng.randrange(9))) for _ in range(30)]
    linked = [Counter((a, b) for one, two in _plain_groups(*plain(t)) for a in one for b in two) for t in texts]
    counts = Counter(p for links in linked for p in links)
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    got = {r["doc_id"]: r for r in jobs.token_alignment(spark, _folder(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, (text, links) in enumerate(zip(texts, linked)):
        groups = _shown(_plain_groups(*plain(text)))
        assert got[k]["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert got[k]["n_best"] == sum(n for p, n in links.items() if counts[p] == most[p[0]])
        assert got[k]["count_sum"] == sum(n * counts[p] for p, n in links.items())


def test_alignment_of_no_documents(spark):
    assert jobs.token_alignment(spark, _folder(spark, [])).count() == 0
    assert jobs.quality_rules(spark, _folder(spark, [])).count() == 0


# --- quality rules ---


def _plain_counts(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab \n\n\t#<é\x1c "), max_size=60))
def test_counts_of_any_text(text):
    assert fertility.count_text(text) == _plain_counts(text)


def test_measures_equal_whole_texts():
    model, whole = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE), Tokenizer.from_file(BYTE_FILE)
    texts = [t for t in ODD_TEXTS if not t or "▁" not in t and "<|" not in t] + ["long river words " * 200 + "🙂"]
    n_tokens, per_token, per_piece, byte_share, entropy = fertility.fertility(BYTE_FILE, PIECE_FILE).measure(texts)
    for k, text in enumerate(texts):
        ids = model.encode(text or "")
        assert n_tokens[k] == (len(whole.encode(" " + text).ids) if text else 0)
        assert per_piece[k] == pytest.approx(len(text or "") / max(1, len(ids)))
        assert byte_share[k] == pytest.approx(sum(map(model.is_byte, ids)) / max(1, len(ids)))
        parts = [ids[i : i + fertility.ENTROPY_TOKENS] for i in range(0, len(ids), fertility.ENTROPY_TOKENS)]
        bits = sum(n * np.log2(len(p) / n) for p in parts for n in Counter(p).values())
        assert entropy[k] == pytest.approx(bits / max(1e-9, sum(len(p) * np.log2(max(2, len(p))) for p in parts)))


def test_unusual_texts_are_rejected_in_every_language(spark):
    rng = random.Random(4)
    words = {0: "the river walks over green stones and under old bridges while children sing slowly".split(),
             1: "der alte Fluss fließt langsam über grüne Steine und unter schmalen Brücken hindurch".split()}
    texts = [" ".join(rng.choice(words[i % 3 % 2]) for _ in range(rng.randrange(60, 200))) for i in range(300)]
    texts[30], texts[31] = ("".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(700)) for _ in range(2))
    texts[30], texts[31] = (" ".join(t[i : i + 7] for i in range(0, 700, 7)) for t in texts[30:32])
    texts[60], texts[61], texts[62] = "too short", None, "same words again " * 40
    got = {r["doc_id"]: r for r in jobs.quality_rules(spark, _folder(spark, texts)).collect()}
    assert {k for k, r in got.items() if r["base_failed"]} == {60, 61, 62}
    assert {k for k, r in got.items() if not r["kept"]} == {30, 31, 60, 61, 62}
