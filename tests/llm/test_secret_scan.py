"""Formats learnt from made-up credentials find others like them, but no plain numbers or words."""

from __future__ import annotations

import random

from jobstream.llm import secret_scan


def test_numbers_and_long_words_are_no_secrets(make_docs):
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("abcdefghijklmnop0123456789", k=24))
    number = lambda: "".join(rng.choices("0123456789", k=16))
    card = lambda: "-".join("".join(rng.choices("0123456789", k=4)) for _ in range(4))
    rows = [(i, f"token={key()} paid with {number()} or {card()} for internationalisation") for i in range(300)]
    plain = [(1000 + i, f"{number()} and {card()} electroencephalography") for i in range(50)]
    hidden = [(2000 + i, f"look at {key()} here") for i in range(50)]
    docs = make_docs(rows + plain + hidden)
    found = {r.doc_id: r.spans for r in secret_scan.scan_documents(docs, secret_scan.learn_formats(docs)).collect()}
    assert not any(found[i] for i, _ in plain)
    assert all(found[i].count(":") == 2 for i, _ in rows)
    assert sum(found[i] == "format:8:32" for i, _ in hidden) >= 45
