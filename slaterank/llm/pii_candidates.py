"""Extract candidate PII spans from text and validate their formats."""

import ipaddress
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex

from slaterank.llm.batches import lengths_to_offsets

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "national_id", "iban", "birth_date", "address", "name"]


@dataclass(frozen=True)
class Candidate:
    kind: str
    start: int
    end: int
    valid: bool | None  # format validation result, or None if there is no validator
    base: bool  # a valid match of a base pattern, treated as PII regardless of labeler votes


def extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _make_card_validator(min_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(
        digits := extract_digits(value)
    ) <= 19 and _passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


def _is_national_id(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


@dataclass(frozen=True)
class _PatternRecognizer:
    kind: str
    trigger: (
        str  # cheap prefilter regex that matches every line the full pattern matches
    )
    pattern: str
    check: Callable[[str], bool] | None = None
    base: bool = False


_DIGIT = "[0-9]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,20}+"
_OBFUSCATED_AT = r" ?[\[(](?:at|AT)[\])] ?"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?)"
_STREET_SUFFIX = (
    "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way|Place)"
)

# (*SKIP) does not change the matches. It avoids retrying a long failed run at every position.
_EMAIL = r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_IPV4 = r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"
_LONG_NUMBER = "[0-9](?:[ -]?[0-9]){15,}+"
_INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

_OBFUSCATED_EMAIL = (
    rf"[\w.+-]++(*SKIP){_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)+"
)
_IPV6 = r"\b[0-9a-fA-F]{1,4}(?::{1,2}[0-9a-fA-F]{1,4}){2,7}\b"
_CARD = (
    r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b"
)
_AMERICAN_PHONE = (
    r"(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
)
_EUROPEAN_PHONE = r"\b0[0-9]{1,4}(?:[ /-][0-9]{2,8}){1,4}\b"
_NATIONAL_ID = r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
_DATE = r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b"
_ADDRESS = rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD}){{1,3}} {_STREET_SUFFIX}\b"
# Use a lookahead so that three consecutive capitalised words yield both overlapping pairs.
_CAPITALISED_WORD_PAIR = rf"\b{_CAPITALISED_WORD} (?=({_CAPITALISED_WORD})\b)"

_RECOGNIZERS = [
    _PatternRecognizer("email", "@", _EMAIL, bool, base=True),
    _PatternRecognizer("ip", _DIGIT, _IPV4, _is_ipv4, base=True),
    _PatternRecognizer(
        "card", _DIGIT, _LONG_NUMBER, _make_card_validator(16), base=True
    ),
    _PatternRecognizer("phone", _DIGIT, _INTERNATIONAL_PHONE, _is_phone, base=True),
    _PatternRecognizer("email", r"[\[(](?:at|AT)[\])]", _OBFUSCATED_EMAIL, bool),
    _PatternRecognizer("ip", _DIGIT, _IPV6, _is_ipv6),
    _PatternRecognizer("card", _DIGIT, _CARD, _make_card_validator(13)),
    _PatternRecognizer("phone", _DIGIT, _AMERICAN_PHONE, _is_phone),
    _PatternRecognizer("phone", _DIGIT, _EUROPEAN_PHONE),
    _PatternRecognizer("national_id", _DIGIT, _NATIONAL_ID, _is_national_id),
    _PatternRecognizer("iban", _DIGIT, _IBAN, _is_iban),
    _PatternRecognizer("birth_date", _DIGIT, _DATE),
    _PatternRecognizer("address", _DIGIT, _ADDRESS, bool),
    _PatternRecognizer("name", r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}", _CAPITALISED_WORD_PAIR),
]


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, int, str, Candidate]]:
    """Yield ``(text index, line offset in the text, line, candidate)`` for each candidate span.

    Candidates never span lines, so Arrow first filters down to the few lines that could contain
    one. Candidates that overlap a base match of the same kind are skipped.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1).tolist()
    first_line_indices = lines_by_text.offsets.to_pylist()
    lines_by_trigger = {
        trigger: set(
            pc.indices_nonzero(pc.match_substring_regex(lines, trigger)).to_pylist()
        )
        for trigger in {recognizer.trigger for recognizer in _RECOGNIZERS}
    }
    for line_index in sorted(set().union(*lines_by_trigger.values())):
        line = lines[line_index].as_py()
        text_index = int(text_indices[line_index])
        recognizers = [
            recognizer
            for recognizer in _RECOGNIZERS
            if line_index in lines_by_trigger[recognizer.trigger]
        ]
        for candidate in _find_line_candidates(line, recognizers):
            yield text_index, line_offsets[line_index] - line_offsets[
                first_line_indices[text_index]
            ], line, candidate


def _find_line_candidates(
    line: str, recognizers: list[_PatternRecognizer]
) -> Iterator[Candidate]:
    seen = set()
    base_masks = defaultdict(lambda: bytearray(len(line)))
    for recognizer in recognizers:
        for match in regex.finditer(recognizer.pattern, line):
            start = match.start()
            end = match.end(match.lastindex or 0)
            if (recognizer.kind, start, end) in seen or 1 in base_masks[
                recognizer.kind
            ][start:end]:
                continue
            seen.add((recognizer.kind, start, end))
            is_valid = recognizer.check(line[start:end]) if recognizer.check else None
            if is_base := recognizer.base and is_valid:
                base_masks[recognizer.kind][start:end] = b"\1" * (end - start)
            yield Candidate(recognizer.kind, start, end, is_valid, is_base)
