"""All addresses and numbers here are made up for the tests."""

import random
import re

from trackdensity.llm.personal import Finder, masked, personal_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "card":
            total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in found.split(".")), "phone": 10 <= len(digits) <= 15}[kind]
    found = [(m.start(), n, m.end(), kind) for n, (kind, form) in enumerate(FORMS.items())
             for m in re.finditer(form, text) if fits(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_spans_told_by_their_form_match_regular_expressions():
    find, draw = Finder(), random.Random(4)
    pieces = ["a.b", "@", "x@y.zz", ".", "..", "-", "+", " ", "(", ")", "é", "\n", "4111 1111 1111 1111", "1.2.3.4", "255", "256", "0", "12", "+1 (555) 010-0199", "_", "://"]
    texts = ["", "@", "a@b.c@d.e", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8.9", "300.1.1.1.2.3.4.5", "4111-1111-1111-1111.", "+1", "9" * 5000 + ".1.1.1"]
    texts += ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 25))) for _ in range(20_000)]
    for text in texts:
        assert [(s, e, k) for s, e, k, announced in find(text) if not announced] == plain_spans(text), text


def test_spans_told_by_what_stands_before_them():
    find = Finder()
    for text, kind, value in [
            ("Write to jo.doe (at) example (dot) org now", "email", "jo.doe (at) example (dot) org"),
            ("Tel. 0555 010 0199, ask for Jo", "phone", "0555 010 0199"), ("my phone: (555) 010-0199", "phone", "(555) 010-0199"),
            ("IBAN GB82 WEST 1234 5698 7654 32.", "account", "GB82 WEST 1234 5698 7654 32"), ("SSN: 000-12-3456", "id_number", "000-12-3456"),
            ("ftp://jo:secret@files.example.org/a", "login", "jo:secret")]:
        assert (text.index(value), text.index(value) + len(value), kind, True) in find(text), text
    for text in ["hotel 5550100199", "IBAN GB83 WEST 1234 5698 7654 32", "telling 12 tales", "https://example.org/a:b", "look (at) this"]:
        assert find(text) == [], text


def test_table_with_odd_rows(documents):
    text = "é: jo@example.org, tel 555 0100 / 10.0.0.1"
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, "x" * 3_000_000 + " jo@example.org")]
    found = personal_data(documents(rows), mask=True).collect()
    plain = sorted((r["doc_id"] or 0, [(s["begin"], s["end"], s["kind"]) for s in r["spans"]], r["masked"]) for r in found)
    once = (1, [(3, 17, "email"), (23, 31, "phone"), (34, 42, "ip")], "é: <email>, tel <phone> / <ip>")
    assert plain == [(0, [(3_000_001, 3_000_015, "email")], "x" * 3_000_000 + " <email>"), once, once, (2, [], None), (3, [], "")]
    assert personal_data(documents([])).count() == 0
    assert masked("abcdef", [(0, 3, "ip", False), (2, 5, "card", False)]) == "<ip><card>f"
