"""Weak supervision labeling functions for PII spans. Each votes 1 (PII), -1 (not) or 0 (abstain)."""

import re
from dataclasses import dataclass
from zlib import crc32

from slaterank.llm.pii_candidates import Candidate, extract_digits

N_FEATURES = 1 << 16

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4
_WORD = re.compile(r"[^\W\d_]+")


def _parse_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, French, German and Spanish.
_GIVEN_NAMES = _parse_word_set("""
    alice ana andrea andrew anna anne antonio barbara camille carlos carmen catherine charles
    christine claire daniel david elena elizabeth emily emma francisco george hans isabel james jane
    javier jean jennifer jessica john jorge jose joseph josé juan julia julie karen klaus laura
    linda lisa louis lucas luis manuel maria marie martin mary maría matthew michael michel miguel
    monika nathalie nicolas olivia patricia paul pedro peter philippe pierre richard robert sabine
    sarah sophie stefan steven susan thomas ursula william wolfgang
""")
_SURNAMES = _parse_word_set("""
    anderson becker bernard brown chen clark davis dubois dupont durand fernandez fernández fischer
    garcia garcía gonzalez gonzález harris hernandez hoffmann jackson johnson jones kim laurent lee
    lefebvre leroy lewis lopez lópez martinez martínez meyer miller moore moreau müller nguyen patel
    perez pérez robinson rodriguez rodríguez sanchez schmidt schneider schulz singh smith sánchez
    taylor thompson wagner walker wang weber williams wilson
""")
# Words in those languages that are capitalised in headings, place names and organisation names.
_NAME_STOPWORDS = _parse_word_set("""
    agency and apache association avenue bank call city college commons company contact council
    county das dear del der des die el et for foundation general group hello in inc institute la le
    les license los ltd mr mrs ms national new north of on public que river road school software
    south states street team the this to und united university with
""")
_MAIL_DOMAINS = _parse_word_set(
    "aol gmail gmx hotmail icloud live orange outlook proton protonmail yahoo"
)
_ROLE_MAILBOXES = _parse_word_set(
    "abuse admin donotreply git info noreply postmaster root sales support"
)
_CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+41",
    "+43",
    "+44",
    "+49",
    "+52",
    "+61",
    "+91",
)
_TOLL_FREE_PREFIXES = ("0800", "1800", "1888", "800", "888")
_NON_ROUTABLE_IP_PREFIXES = (
    "0.",
    "10.",
    "127.",
    "169.254.",
    "192.168.",
    "255.",
    "fe80:",
)

# Context keywords that indicate each kind of PII, and keywords that indicate a false positive.
_POSITIVE_KEYWORDS = {
    "email": _parse_word_set("contact correo courriel email mail reach write"),
    "ip": _parse_word_set("address client connected host ip login visitor"),
    "card": _parse_word_set(
        "amex card carte credit karte mastercard paid tarjeta visa"
    ),
    "phone": _parse_word_set(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    "national_id": _parse_word_set("security social ssn taxpayer"),
    "iban": _parse_word_set("account bank compte cuenta iban konto transfer"),
    "birth_date": _parse_word_set(
        "birth birthday born dob geboren nacida nacido né née"
    ),
    "address": _parse_word_set("address deliver home live lives resides ship"),
    "name": _parse_word_set(
        "contact dear dr frau herr madame miss mme monsieur mr mrs ms name named sr sra"
    ),
}
_NEGATIVE_KEYWORDS = _parse_word_set("""
    build chapter invoice isbn order part published release released revision section serial sku
    ticket tracking updated version
""")


@dataclass(frozen=True)
class Mention:
    """A candidate span with its surrounding context."""

    kind: str
    valid: bool | None
    value: str
    before: str
    after: str
    words: list[str]
    words_before: list[str]

    @classmethod
    def of(cls, line: str, candidate: Candidate) -> "Mention":
        start, end = candidate.start, candidate.end
        value = line[start:end]
        before = line[max(start - _CONTEXT_CHARS, 0) : start]
        after = line[end : end + _CONTEXT_CHARS]
        words_before = _WORD.findall(before.lower())[-_CONTEXT_WORDS:]
        words = _WORD.findall(value.lower())
        return cls(
            candidate.kind, candidate.valid, value, before, after, words, words_before
        )


def _format(mention: Mention) -> int:
    """Vote on format validity (check digits, ranges and lengths), abstaining if it is unknown."""
    return {True: 1, None: 0, False: -1}[mention.valid]


def _label_fragment(mention: Mention) -> int:
    """Vote -1 if the span is part of a longer identifier or path."""
    continues_left = re.search(r"(\w[./_-]?|#)$", mention.before)
    return -bool(continues_left or re.match(r"[./_-]?\w", mention.after))


def _label_placeholder(mention: Mention) -> int:
    """Vote -1 for placeholders: one or two distinct digits, sequential digits or a repeated word."""
    if mention.kind == "name":
        return -(len(set(mention.words)) == 1)
    digits = extract_digits(mention.value)
    return -(
        len(digits) >= 8 and (len(set(digits)) <= 2 or digits in "01234567890123456789")
    )


def _label_known_prefix(mention: Mention) -> int:
    """Vote 1 if the span starts with a known given name, card issuer prefix or calling code."""
    if mention.kind == "name":
        return int(mention.words[0] in _GIVEN_NAMES)
    prefixes = {"card": _CARD_ISSUER_PREFIXES, "phone": _CALLING_CODES}.get(
        mention.kind, ()
    )
    return int(mention.value.startswith(prefixes))


def _label_known_suffix(mention: Mention) -> int:
    """Vote 1 if any word after the first is a known surname or personal email provider."""
    gazetteer = {"name": _SURNAMES, "email": _MAIL_DOMAINS}.get(
        mention.kind, frozenset()
    )
    return int(not gazetteer.isdisjoint(mention.words[1:]))


def _label_non_personal(mention: Mention) -> int:
    """Vote -1 for a place, organisation, role mailbox, toll-free number or non-routable IP."""
    match mention.kind:
        case "name":
            return -(not _NAME_STOPWORDS.isdisjoint(mention.words))
        case "email":
            return -(not _ROLE_MAILBOXES.isdisjoint(mention.words[:1]))
        case "phone":
            return -extract_digits(mention.value).startswith(_TOLL_FREE_PREFIXES)
        case "ip":
            return -mention.value.startswith(_NON_ROUTABLE_IP_PREFIXES)
    return 0


def _label_positive_context(mention: Mention) -> int:
    """Vote 1 if a keyword for this kind closely precedes the span (immediately, for names)."""
    context_words = (
        mention.words_before[-1:] if mention.kind == "name" else mention.words_before
    )
    return int(not _POSITIVE_KEYWORDS[mention.kind].isdisjoint(context_words))


def _label_negative_context(mention: Mention) -> int:
    return -(not _NEGATIVE_KEYWORDS.isdisjoint(mention.words_before[-2:]))


LABELERS = {
    "regex_format": _format,
    "regex_fragment": _label_fragment,
    "regex_placeholder": _label_placeholder,
    "gazetteer_start": _label_known_prefix,
    "gazetteer_end": _label_known_suffix,
    "gazetteer_impersonal": _label_non_personal,
    "context_cue": _label_positive_context,
    "context_counter_cue": _label_negative_context,
}


def apply_labelers(mention: Mention) -> list[int]:
    return [labeler(mention) for labeler in LABELERS.values()]


def extract_features(mention: Mention, votes: list[int]) -> list[int]:
    """Return hashed features: labeler votes, plus shape and words to generalize beyond the votes."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", mention.value))
    kind_features = [
        "",
        f"shape {shape}",
        *(f"word {word}" for word in mention.words[:1] + mention.words[-1:]),
        *(f"before {word}" for word in mention.words_before[-2:]),
        *(f"after {word}" for word in _WORD.findall(mention.after.lower())[:1]),
    ]
    vote_features = [f"{name} {vote}" for name, vote in zip(LABELERS, votes) if vote]
    names = [
        *vote_features,
        *(f"{mention.kind} {feature}" for feature in kind_features + vote_features),
    ]
    return [crc32(name.encode()) % N_FEATURES for name in names]
