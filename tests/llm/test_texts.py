"""Per-document operators against plain versions of the same rules."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fathomkit.llm import decontamination, piece_counts, pseudonyms, quality, secret_scan
from fathomkit.llm.encoding import TextEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "Ünïcode İŉ Σς ½² naïve é  x\tY", "don't WE'LL 's", "<|endoftext|> a",
             "x" * 5000, "word " * 3000, "日本語 テキスト", "\x00\x1f control"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(TOKENIZER, remember=50)


def _plain_ids(encoder, text):
    return encoder._tokenizer.encode(text or "", add_special_tokens=False).ids


def test_one_long_text_does_not_overfill_the_memory_of_chunks():
    small, large = TextEncoder(TOKENIZER, remember=50), TextEncoder(TOKENIZER)
    text = " ".join(f"Word{i}, again" for i in range(300))
    assert small.encode(text) == large.encode(text)
    assert len(small._chunks) <= 50 and len(small._words) <= 50


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_encoder_equals_tokenizer_on_odd_texts(encoder, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _plain_ids(encoder, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aB'sé1 \n\t.|<>́İŉΣ½-_"), max_size=40))
def test_encoder_equals_tokenizer(encoder, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _plain_ids(encoder, text)


# --- secrets (all credentials here are made up for the tests) ---


def test_strong_secrets():
    text = 'API_KEY = "abc123XYZ" token: ab AKIA' + "Q" * 16 + " " + "0f" * 12 + " secret=token:abcdefgh"
    spans = secret_scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in spans if k in ("assign", "access", "hex")] == [
        ("assign", 'API_KEY = "abc123XYZ'), ("access", "AKIA" + "Q" * 16), ("hex", "0f" * 12)]
    assert secret_scan.find_secrets("ſecret=abcdefgh toKen=abcdef") == [("assign", 16, 28)]  # only ASCII letters fold


def test_weak_parts_count_only_together():
    value = "Zk39fjA8sLq02mXw7TyB"
    alone = f"the build {value} is new"
    assert secret_scan.find_secrets(alone) == []
    joined = f"login: carol\nuse {value} at https://vault.example.com/v1"
    assert {k for k, _, _ in secret_scan.find_secrets(joined)} == {"identifier", "weak_secret", "endpoint"}
    for between in ("\n\n", " x" * 4000, "\n\n\nmore text\n\n"):  # however far apart in one section
        assert {k for k, _, _ in secret_scan.find_secrets(f"login: carol{between} {value}")} == {"identifier", "weak_secret"}
    for heading in ("[other]", "## Other", "-----"):
        assert secret_scan.find_secrets(f"login: carol\n{heading}\nuse {value}") == []


def test_credentials_in_one_config_section():
    key_id, value = "AKIA" + "Q7" * 8, "Zk39fjA8sLq02mXw7TyB/pR4+nD6vHc1GtE5uJiO"
    text = f"[default]\nregion = north\nkey = {key_id}\n\n; rotated in spring\n\nprivate = {value}\n\n[other]\nbuild = {value}x\n"
    assert {(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)} == {("access", key_id), ("weak_secret", value)}


@pytest.mark.parametrize("value, found", [
    ("src/Main/Java2/Parser/Index/Token", False), ("getUserNameFromToken2Parser", False), ("quarterly-report-2024-final-version", False),
    ("550e8400-e29b-41d4-a716-446655440000", False), ("zk39fja8slq02mxw7tyb4", True), ("Zk39fjA8sLq02mXw7TyB", True)])
def test_random_values_are_told_from_names(value, found):
    assert any(k == "weak_secret" for k, _, _ in secret_scan.find_secrets(f"login: carol, {value}")) == found


@pytest.mark.parametrize("form", ["{}={}", "{} = {}", '{}="{}"', "{} = '{}'", "{}: {}", '"{}":"{}"'])
def test_named_values_are_found_however_they_are_written(form):
    key_id, value = "AKIA" + "Q7" * 8, "Zk39fjA8sLq02mXw7TyB/pR4+nD6vHc1GtE5uJiO"
    text = form.format("AWS_ACCESS_KEY_ID", key_id) + "\n" + form.format("AWS_SECRET_ACCESS_KEY", value) + "\n"
    assert {(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)} == {("access", key_id), ("weak_secret", value)}


@pytest.mark.parametrize("length", [20, 128, 129, 5000])
def test_random_values_of_any_length(length):
    value = ("Zk39fjA8sLq02mXw7TyB" * length)[:length]
    assert ("weak_secret", 19, 19 + length) in secret_scan.find_secrets(f"login: carol, uses {value}")


@pytest.mark.parametrize("link", ["https://host/x?sig={}", "https://hooks.example.com/services/T01/{}", "https://host/x?a=1&sig={}&b=2"])
@pytest.mark.parametrize("value", ["Zk39fjA8sLq02mXw7TyB", "Zk39fjA8sL-q02mXw7TyB_R4n"])
def test_secrets_inside_addresses_need_an_identifier(link, value):
    address = link.format(value)
    text = f"login: carol at {address}"
    assert {(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)} == {
        ("identifier", "login: carol"), ("endpoint", address), ("weak_secret", value)}
    assert secret_scan.find_secrets(f"see {address} and {address}") == []


def test_escaped_signatures_and_plain_paths():
    signed = "https://host/x?sig=Zk39fjA8sL%2Fq02mXw7%2BTyB%3D"
    assert secret_scan.redact(f"login: carol at {signed}", secret_scan.find_secrets(f"login: carol at {signed}")) == "[identifier] at [endpoint]"
    assert secret_scan.find_secrets("login: carol at https://example.com/Docs/2024/First/Part/index") == []


def test_redaction_covers_every_span():
    text = "a password=hunter22 b " + "ab" * 15
    assert secret_scan.redact(text, secret_scan.find_secrets(text)) == "a [assign] b [hex]"
    for odd in ODD_TEXTS:
        assert secret_scan.redact(odd, secret_scan.find_secrets(odd)) == odd


# --- benchmark passages ---


def _windows(words, size=decontamination.WINDOW_WORDS):
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def _expected_matches(text, items):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for name, item in items:
        plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        for window in set(_windows(plain)):
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(name)
    return len(words), len(hit), sorted(found)


def test_benchmark_scan_equals_plain_search():
    rng = random.Random(3)
    words = ["a", "b", "C", "é", "d1"]
    make = lambda n: rng.choice([" ", "--"]).join(rng.choice(words) for _ in range(n))
    for _ in range(150):
        items = [(str(i), make(rng.choice([0, 1, 2, 5, 10, 11, 14]))) for i in range(4)] + [("none", None)]
        passage = items[rng.randrange(4)][1]
        text = f"{make(rng.randrange(20))} {passage} {make(rng.randrange(20))}"
        n, hits, found = decontamination.scan(text, decontamination.window_tables(items))
        assert (n, sum(b - a for a, b in hits), found) == _expected_matches(text, items)


# --- word pieces ---


def _greedy(word, pieces):
    data, at, n = word.encode(), 0, 0
    while at < len(data):
        end = next((e for e in range(len(data), at, -1) if data[at:e] in pieces), None)
        if end is None:
            return 1
        at, n = end, n + 1
    return n


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abcd", min_size=1, max_size=5), min_size=1), st.lists(st.text("abcde", min_size=1, max_size=12)))
def test_piece_counts_equal_greedy_matching(vocabulary, words):
    pieces = {p.encode() for p in vocabulary}
    counter = piece_counts.PieceCounter(pieces)
    assert [counter.word(w) for w in words] == [_greedy(w, pieces) for w in words]


def test_piece_counts_with_a_real_vocabulary():
    pieces = piece_counts.byte_level_pieces(TOKENIZER)
    counter = piece_counts.PieceCounter(pieces)
    for text in ODD_TEXTS:
        words = piece_counts.WORDS.findall((text or "").lower())
        assert counter.text(text) == (len(words), sum(_greedy(w, pieces) for w in words))


def _greedy_with_ends(word, pieces, last):
    data, at, n = word.encode(), 0, 0
    while at < len(data):
        end = next((e for e in range(len(data), at, -1) if data[at:e] in (last if e == len(data) else pieces)), None)
        if end is None:
            return 1
        at, n = end, n + 1
    return n


@settings(max_examples=300, deadline=None)
@given(*[st.sets(st.text("abc", min_size=1, max_size=4), min_size=1)] * 2, st.lists(st.text("abcd", min_size=1, max_size=12)))
def test_pieces_that_end_a_word_stand_only_there(inner, ending, words):
    pieces, last = ({p.encode() for p in v} for v in (inner, ending))
    counter = piece_counts.PieceCounter(pieces, last)
    assert [counter.word(w) for w in words] == [_greedy_with_ends(w, pieces, last) for w in words]


def test_piece_counts_follow_the_word_ends_of_a_real_vocabulary(encoder):
    pieces, last = (piece_counts.byte_level_pieces(TOKENIZER, last=ends) for ends in (False, True))
    counter = piece_counts.PieceCounter(pieces, last)
    for text in ["the river walks over green stones", "unbelievable", *filter(None, ODD_TEXTS)]:
        words = piece_counts.WORDS.findall(text.lower())
        assert counter.text(text) == (len(words), sum(_greedy_with_ends(w, pieces, last) for w in words))
    assert b"the" in last and counter.word("thethe") == len(_plain_ids(encoder, "thethe"))


# --- pseudonyms (all personal data here is made up for the tests) ---


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 5000), st.data())
def test_permutation_stays_in_range_and_can_be_undone(size, data):
    value = data.draw(st.integers(0, size - 1))
    new = pseudonyms.permute(value, size, b"k", "x")
    assert 0 <= new < size and pseudonyms.permute(new, size, b"k", "x", back=True) == value


def test_pseudonyms_keep_format_and_links():
    text = "card 4111 1111 1111 1111 born 1984-02-29, 29/02/1984; call +1 (555) 010-7788 from 10.0.0.1 or Al.7@mail.example.org"
    new, n = pseudonyms.Pseudonyms(b"key").replace(text)
    assert n == 6 and pseudonyms.Pseudonyms(b"key", back=True).replace(new) == (text, 6)
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", t)))
    assert shape(re.sub(r"from \S+", "", new)) == shape(re.sub(r"from \S+", "", text))
    card = re.sub(r"\D", "", new[5:24])
    assert pseudonyms.check_digit(card[:-1]) == card[-1]
    assert card in pseudonyms.Pseudonyms(b"key").replace("4111111111111111")[0]
    day = re.search(r"\d{4}-\d\d-\d\d", new)[0]
    assert "/".join(reversed(day.split("-"))) in new
    assert pseudonyms.Pseudonyms(b"other").replace(text)[0] != new


@pytest.mark.parametrize("code, forms", [
    ("1", ["+1 555 010 7788", "+15550107788", "+1 (555) 010-7788", "+1-555-010-7788"]),
    ("44", ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958"]),
    ("353", ["+353 1 020 9912", "+35310209912", "+353.10209912"])])
def test_phone_numbers_stay_linked_however_punctuated(code, forms):
    new = [pseudonyms.Pseudonyms(b"key").replace(f) for f in forms]
    assert [pseudonyms.Pseudonyms(b"key", back=True).replace(t)[0] for t, _ in new] == forms
    digits = {re.sub(r"\D", "", t.replace("(0)", "")) for t, _ in new}
    assert len(digits) == 1 and digits.pop().startswith(code) and all(t != f for (t, _), f in zip(new, forms))


@pytest.mark.parametrize("forms", [
    ["+1 555 010 7788", "(555) 010-7788", "555-010-7788", "555.010.7788", "1-555-010-7788", "1 (555) 010-7788"],
    ["+44 20 7946 0958", "020 7946 0958", "(020) 7946 0958"], ["+49 30 1234567", "030/1234567", "030 123 45 67"],
    ["+33 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89"], ["+7 495 123 45 67", "8 (495) 123-45-67"]])
def test_national_phone_numbers_are_linked_with_international_ones(forms):
    new = [pseudonyms.Pseudonyms(b"key").replace(f"call {f}, or")[0] for f in forms]
    assert [pseudonyms.Pseudonyms(b"key", back=True).replace(t)[0] for t in new] == [f"call {f}, or" for f in forms]
    assert len({re.sub(r"\D", "", t)[-9:] for t in new}) == 1 and not set(new) & {f"call {f}, or" for f in forms}


def test_dates_written_month_first():
    names, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", back=True)
    for n in range(13, 32):
        iso, day_first, month_first = (names.replace(t)[0] for t in (f"1984-12-{n}", f"{n}/12/1984", f"12/{n}/1984"))
        year, month, day = iso.split("-")
        assert (day_first, month_first) == (f"{day}/{month}/{year}", f"{month}/{day}/{year}")
        assert back.replace(month_first) == (f"12/{n}/1984", 1) and iso != f"1984-12-{n}"
    for n in range(1, 13):
        assert back.replace(names.replace(f"03/{n:02}/1984")[0]) == (f"03/{n:02}/1984", 1)


@pytest.mark.parametrize("forms", [
    ["123-45-6789", "123 45 6789"], ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"], ["GB29 NWBK 6016 1331 9268 19"],
    ["3/4/1984", "03/04/1984", "1984-04-03", "1984/4/3", "3.4.1984"], ["29-02-1984", "1984/02/29", "2/29/1984", "1984-2-29"]])
def test_other_forms_are_replaced_and_stay_linked(forms):
    names, back = pseudonyms.Pseudonyms(b"key"), pseudonyms.Pseudonyms(b"key", back=True)
    new = [names.replace(f"is {f}, or")[0] for f in forms]
    assert [back.replace(t)[0] for t in new] == [f"is {f}, or" for f in forms] and not set(new) & {f"is {f}, or" for f in forms}
    parts = {tuple(sorted(int(p) for p in re.findall(r"\d+", t))) if "19" in forms[-1] and len(f) <= 10 else re.sub(r"\W", "", t) for f, t in zip(forms, new)}
    assert len(parts) == 1


def test_mail_hosts_are_replaced_alike():
    new, n = pseudonyms.Pseudonyms(b"key").replace("a.smith@smith-family.org and b@SMITH-family.org")
    hosts = re.findall(r"@(\S+)", new)
    assert n == 2 and hosts[0] == hosts[1] != "smith-family.org" and hosts[0].endswith(".org")


def test_other_numbers_are_no_phone_numbers():
    text = "in 2019-2024, 0.123 456, 123 456 789, Smith (2019) 123-145, 1,555 010, ISBN 978-0-306-40615-7, 12:30 08:15"
    assert pseudonyms.Pseudonyms(b"key").replace(text) == (text, 0)


@pytest.mark.parametrize("text", [*ODD_TEXTS, "999.1.1.1 1984-13-45 12345"])
def test_texts_without_personal_data_stay(text):
    assert pseudonyms.Pseudonyms(b"key").replace(text) == (text, 0)


# --- quality ---


def test_quality_network_learns_and_covers_whole_texts():
    rng = random.Random(5)
    good = lambda n: " ".join(rng.choice(["river", "stone", "walks", "over", "green", "the"]) for _ in range(n)) + "."
    bad = lambda n: " ".join(rng.choice(["RIVER!!", "stone%%%", "WALKS!!", "over***"]) for _ in range(n))
    texts = [f(rng.randrange(5, 300)) for _ in range(150) for f in (good, bad)]
    model = quality.train(texts, [1, 0] * 150)
    scores = [model.score(f(rng.randrange(5, 300))) for _ in range(100) for f in (good, bad)]
    assert np.mean([(s >= 0.5) == (i % 2 == 0) for i, s in enumerate(scores)]) > 0.97
    assert all(0 <= model.score(t) <= 1 for t in ODD_TEXTS)
    assert model.score(good(3000)) > model.score(good(300) + bad(2700))


def test_quality_learns_from_long_texts(spark):
    good, bad = "the river walks over green stones. ", "STONE%%% WALKS!! over*** "
    rows = [(i, (good if i % 2 else bad) * (900 if i % 2 else 9), i % 2) for i in range(40)]  # one class has only long texts
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert model.score(good * 5) > 0.6 > 0.4 > model.score(bad * 5)


def test_quality_without_both_classes_is_constant():
    assert quality.train([], []).score("x") == 0.5
    assert quality.train(["a", None], [1, 1]).score(None) == 1.0


@pytest.mark.parametrize("length", [0, 1, 4, 5, 255, 256, 257, 508, 509, 5000])
def test_chunks_hold_every_filter_position(length):
    text = "".join(chr(97 + i % 23) for i in range(length))
    chunks = quality.chunks_of(text)
    windows = {bytes(c[i : i + quality.WIDTH]) for c in chunks for i in range(quality.CHUNK - quality.WIDTH + 1)}
    assert all(text[i : i + quality.WIDTH].encode() in windows for i in range(length - quality.WIDTH + 1))
    assert text[:length].encode() in b"".join([bytes(c[: quality.STRIDE]) for c in chunks[:-1]] + [bytes(chunks[-1])])
