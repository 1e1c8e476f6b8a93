"""The filter audit against a plain count over every order, on made-up texts."""

import itertools
import re

import pyarrow as pa

from tracegraph.llm.filter_audit import filter_audit, scan_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")

LONG = "x" * 200
TEXTS = [None, "", " \n\t", "one", "One TWO two", "été \U0001f600 naïve", LONG + " " + LONG + " " + LONG[:-1] + "y", "a\x0bb\x0cc\r\nd",
         " ".join(f"word{i}" for i in range(120)), " ".join(f"word{i % 90}" for i in range(120)),
         " ".join(f"WORD{i}" for i in range(120)), " ".join(f"w{i}" for i in range(99)) + " 5%", "12345678 123456789 12345678 123456780"]


def test_scan_counts_what_a_plain_reading_counts():
    for texts in (TEXTS, ["ab", "cd", "", "ab"], []):
        found = scan_texts(pa.array(texts, pa.string()))
        plain = [t or "" for t in texts]
        assert found["words"].tolist() == [len(WORD.findall(t)) for t in plain]
        assert found["distinct_words"].tolist() == [len(set(WORD.findall(t))) for t in plain]
        assert found["capitals"].tolist() == [len(re.findall("[A-Z]", t)) for t in plain]
        assert found["n_chars"].tolist() == [len(t) for t in plain]
        assert found["symbols"].tolist() == [len(re.findall(r"[#$%&*|]", t)) for t in plain]


def plain_fails(rows):
    fails = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        fails.append("".join(letter for letter, failed in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), copy]) if failed))
    return fails


def test_audit_matches_every_order(spark):
    rows = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(TEXTS * 3)]
    rows += [(5, TEXTS[5], "en"), (None, TEXTS[8], "en"), (None, None, None)]
    marks = [(i, i % 3 if i % 5 else None, i % 2) for i in range(0, 39, 2)] + [(4, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id bigint, text string, lang string, fails string, words string")
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    fails = plain_fails(rows)
    good, toxic = ({i for i, *values in marks if i is not None and values[k] == 1} for k in (0, 1))
    expected = {}
    for part in ("en", "de", ""):
        texts = [(i, f) for (i, _, lang), f in zip(rows, fails) if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = texts
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                removed_by[letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in texts) - len(gone), sum(f == letter for _, f in texts),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    found = {tuple(r[:3]): list(r[3:]) for r in filter_audit(docs, labels).collect()}
    assert found == expected
    assert filter_audit(docs.limit(0), labels).count() == 0
