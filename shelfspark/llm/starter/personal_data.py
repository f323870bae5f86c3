"""Synthetic text lines containing fake PII and hard negatives that resemble it."""

from random import Random
from string import ascii_letters, ascii_uppercase, digits

from shelfspark.llm.pii_patterns import Span
from shelfspark.llm.starter import prose

SCHEMA = "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"

# Source code snippets in VALUE_TEMPLATES notation: value prefixes, expressions and constants.
_ASSIGNMENT_TEMPLATES = 'w = |w_w = |w.w = |XXXX_XXX = |w=|w(w_w=|w == |w != |w >= |w += |w = "|XXXX = "|w == "'
_CALL_TEMPLATES = (
    "w(9)|w99(w)|w(w[9:99])|w.w99(w)|_w_w99(w[99:99])|w[9]|w9[9:w]|w.w[9][9]|w(-9999)|w(w(99,999))"
    "|w.w()[:-9].w('w')|W(9.99)|w.w.w([w_w])[9]|w[9:w]+w|w(w9,"
)
_CONSTANT_TEMPLATES = (
    "0xHH|0x9999|0xXX9X|9**99|99_999|9.9)|b'\\999'|\\xHH[99m|\\xHH[9;99m|\\xHH\\xHH\\xHH"
    "|XXX_XXXX_99|w999_w|w-9|r'[0-9]+(?:w)*'|{9!r}|w_XX.XXX-9"
)

# Maps each PII kind to (context prefixes, value templates) pairs. Placeholders: 9 is a digit, N a
# number below 256, H a hex digit, F an uppercase hex digit, X an uppercase letter, Z a letter or
# digit, w a word, W a capitalized word, Y a year and R a round number. Kind None is non-PII.
VALUE_TEMPLATES = {
    "email": [
        ("||mail|contact:", "w@w.w|w.w@w.w|w.99@w9.w.w|w99@w.w.w|W.W@w-w.w|w_w+w@w.w")
    ],
    "ip": [("||host|from", "N.N.N.N|N.N.N.N|N.N.N.N|HHHH:HHH:HHHH::HHH:HHHH")],
    "card": [
        ("|||card|Visa:", "9" * 16),
        ("|||card|Visa:", "9999 9999 9999 9999|9999-9999-9999-9999"),
        ("card|Amex", f"{'9' * 15}|9999 999999 99999"),
    ],
    "phone": [
        (
            "|||call|Tel:",
            "+9 (999) 999-9999|+9 (999) 999-9999|(999) 999-9999|999-999-9999",
        ),
        (
            "||phone",
            "+99 99 9999 9999|+99 999 9999999|+99999999999|999.999.9999|+9-999-999-9999",
        ),
        ("call|Phone:|mobile|fax", "9999999999|999-9999|0999 9999999|09 99 99 99 99"),
    ],
    "national_id": [("|SSN|ssn:", "999-99-9999")],
    "bank_account": [("|IBAN|account:", f"XX{'9' * 20}|XX99 9999 9999 9999 9999 99")],
    "secret": [
        (
            'password=|password: |token = "|api_key=|secret: |Bearer |pwd=|key = "',
            f"{'H' * 18}|{'H' * 32}|{'H' * 40}|{'F' * 32}|{'Z' * 12}|{'Z' * 24}|w99W",
        ),
        ("||key", f"XXXX{'X9XX' * 4}|XXXX{'X' * 9}99XX9XX|w_{'Z' * 36}|w-{'Z' * 32}"),
    ],
    "name": [
        (
            "Mr.|Mrs.|Ms|Dr.|Prof.|Herr|Mme|Dear|my name is|Name:|signed",
            "W|W W|W W|W W-W",
        )
    ],
    "address": [("||at", "99 W Street|999 W Road|9 W Avenue|9999 W Lane|99 W W Drive")],
    None: [
        (
            "||in|about|of",
            "9|99|999|9999|9.9|99.99|9,999|99%|$99.99|9999-99-99|99/99/9999|99:99",
        ),
        (
            "|||",
            "W|W W|W W W|XXX|XXXXXXX!! XXXXX!!|XX XX-XX 9.9|w###|w*** w$$$|w-w|w9|(w)|9999-9999",
        ),
        (
            "||",
            f"{'X' * 17}!!|www|Www|wwww|https://w.w/w/9999|w.w|w = 99|w=w|9.9.9|[XXXXX]",
        ),
        ("Version|version|build", "9.9|9|9.9.99|9.99.9.9999"),
        (
            "order|Invoice|ISBN|tracking|serial",
            f"{'9' * 8}|{'9' * 13}|{'9' * 16}|999-9-99-999999-9",
        ),
        ("commit|checksum", f"{'H' * 8}|{'H' * 40}"),
        (
            "the key|a secret|password|name|call|dear|card|street|account|token",
            "w|of|is w|w w",
        ),
        (
            "a name.|the name.|name,|its name|key.|signed.|a token.|password.",
            "W w|W w w|w_w|w.w",
        ),
        ("|||the|of|XXX|See", "W W|W W|W W|W W W|W W W W|W-W W|W. W|W of W W"),
        ("||the name|names|key", "w W W|w. W W|of W|w W. W"),
        (
            "|||XX",
            "99999-9999|9,999,999|9,999,999,999|999,999.99|0xHHHHHHHH|@w.w|w.w9_w99(w)",
        ),
        ("||years|in|Total:", "Y Y Y Y|Y Y Y|Y Y|Y-Y Y-Y|Y Y Y Y Y|Y (Y) Y|(Y)"),
        (
            "||Total:|Size:",
            "R R R|R R R R|9 99 999 9999|999 999 999|99 99 99 99|999 9999|9 9 9 9",
        ),
        (
            "||",
            "9.99 99.9 999.9|-9 +9 -99.9|+99 +9|9e-99 9.9e+99|0xHH 0xHHHH|999 W|9 W W|Y W",
        ),
        (
            "||",
            "w_w w.w() w(w)|w_w_w|__w__ w.__w__()|X9 X9 XX9|XX_XXXX|XXX-9 XXX 999|w[w] w(9)",
        ),
        (
            "||name|key|token",
            "w = w_w|w(w=W, w=9)|w ::= w_w w|-> W[w]|WW WWW|-w --w-w|/w/w.w",
        ),
        (
            "||",
            "----- -----|+-----+------+|- - -|___ / ^ ~|(w, w) (9, 9)|w/w w's w\\w|w:w w+w",
        ),
        (_ASSIGNMENT_TEMPLATES, _CALL_TEMPLATES),
        (_ASSIGNMENT_TEMPLATES, _CONSTANT_TEMPLATES),
        (_ASSIGNMENT_TEMPLATES, f"{_CALL_TEMPLATES}|{_CONSTANT_TEMPLATES}"),
        (
            "key=|key = |token = |token &|name = |name=|password = ",
            f"{_CALL_TEMPLATES}|0xHH|w[w]|w.w()",
        ),
    ],
}

_ALPHABETS = {
    "9": digits,
    "H": "0123456789abcdef",
    "F": "0123456789ABCDEF",
    "X": ascii_uppercase,
    "Z": ascii_letters + digits,
}
_VALUE_SUFFIXES = ["", "", "", "", "", ".", ",", "!!", ";"]


def generate_labelled_lines(
    count: int = 3000, seed: int = 1
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` pairs, each with one to three possibly adjacent values."""
    random = Random(seed)
    return [_line(random) for _ in range(count)]


def _line(random: Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(random.randint(1, 3)):
        kind = random.choice([*VALUE_TEMPLATES, *[None] * 13])
        prefix, template = (
            random.choice(options.split("|"))
            for options in random.choice(VALUE_TEMPLATES[kind])
        )
        text += (
            _generate_filler(random) + prefix + ("" if prefix[-1:] in ' ="' else " ")
        )
        value = "".join(_expand_placeholder(random, symbol) for symbol in template)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        closing_quote = '"' if prefix.endswith('"') else ""
        text += value + closing_quote + random.choice(_VALUE_SUFFIXES) + " "
    return (text + _generate_filler(random)).rstrip() + random.choice(["", "\n"]), spans


def _generate_filler(random: Random) -> str:
    words = prose.phrase(random, 1, 4)
    first_sentence = prose.phrase(random, 1, 2).capitalize()
    sentences = f"{first_sentence}. {words.capitalize()}{random.choice(['', '.'])} "
    return random.choice(
        ["", f"{words} ", f"{words} ", f"{words}, ", sentences, sentences]
    )


def _expand_placeholder(random: Random, symbol: str) -> str:
    if symbol in _ALPHABETS:
        return random.choice(_ALPHABETS[symbol])
    if symbol == "N":
        return str(random.randrange(256))
    if symbol == "Y":
        return str(random.randrange(1400, 2100))
    if symbol == "R":
        return str(random.randrange(1, 100) * random.choice([10, 100]))
    if symbol in "wW":
        word = prose.word(random)
        return word if symbol == "w" else word.capitalize()
    return symbol
