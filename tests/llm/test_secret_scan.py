"""Test secret span detection and the scan ledger. All credentials here are fake test values."""

import hashlib
import re
from recordmill.llm.secret_scan import scan_secrets
from tests.llm.support import frame, sample

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX_KEY = "0123456789abcdef" * 2


def find_reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*match.span(), "assign")
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return [
        (kind, start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


def test_handles_edge_case_rows_and_reports_code_point_offsets(spark, warehouse):
    texts = [
        None,
        "",
        f"🚲é API_KEY' : '{ACCESS_KEY}",
        "token: secret: abcdefghij",
        "to\N{KELVIN SIGN}en=abcdefghij",
    ]
    texts += [
        f"passwd={HEX_KEY} {HEX_KEY[1:]} AKIA12345678901",
        "clean " * 10**6 + f"Secret={HEX_KEY}",
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[5])]
    scanned_rows = scan_secrets(frame(spark, rows), warehouse, ["doc_id"]).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.findings]) for row in scanned_rows
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, find_reference_spans(text or "")) for doc_id, text in rows), key=str
    )
    assert (2, [("assign", 3, 35), ("access", 15, 35)]) in actual


def test_handles_empty_input(spark, warehouse):
    assert scan_secrets(frame(spark, []), warehouse, ["doc_id"]).isEmpty()
