"""Synthetic PII training examples for unannotated corpora.

Lines with synthetic names, phone numbers and credentials are appended to real texts. The real text
provides corpus-specific negative examples and the synthetic lines provide the positive ones: each
person is introduced once, and is also mentioned without any context cue.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence
from functools import partial

from reeltrail.llm.pii_mentions import CONTEXT_CUES, GIVEN_NAMES, ROLE_MAILBOXES
from reeltrail.llm.pii_patterns import Span

Example = tuple[str, Sequence[Span]]

_INTRODUCTION_TEMPLATES = (
    "We spoke with {title}. {last} about it.",
    "{title} {first} {last} will attend.",
    "It was sent to {title}. {first} {last}, who agreed.",
    "{name_cue} {first} {last},",
    "{name_cue} {first},",
    "{name_cue}: {first} {last}",
    "My {name_cue} is {first} {last} and I live here.",
    "Please {name_cue} {first} {last} for more.",
    "{first} {last} can be reached at {address} all day.",
)
_FOLLOW_UP_TEMPLATES = (
    "{last} did not answer.",
    "Later on {first} left the room.",
    "They thanked {last}, and went home.",
    "It belongs to {first} {last} now.",
    "{first} said so.",
)
_LOWERCASE_NAME_TEMPLATES = (
    "and then {last_lower} wrote back",
    "we asked {first_lower} {last_lower} about it",
    "so thanks to {first_lower}, as ever",
)
_OTHER_PII_TEMPLATES = (
    "{phone_cue}: {phone}",
    "You can {phone_cue} us at {phone} today.",
    "Use {phone_cue} {phone}, or else {phone} again.",
    "and {secret_cue}={secret} then",
    'the {secret_cue} = "{secret}" was set, so {secret} works',
    "{secret_cue}: {secret}",
    'so{mark}{secret_cue} = "{secret}"{mark}{thing}{mark}then',
    "export {secret_cue}='{secret}'",
    'it has "{secret_cue}": "{secret}", too',
    "it {access_key} is",
    "{access_key} {thing} it is.",
    "{thing} {access_key} it is.",
    "as {access_key}, and so on",
    "{thing} {secret_cue}={secret} {place} too",
    "{thing} {given} {family} met them there.",
    "{given} {family} and others came to {place}.",
    "it was made by {given} {family}.",
)
_NON_PII_TEMPLATES = (
    "They met near {thing} {place} in {year}.",
    "{thing} is larger than {place}, and {thing} is older.",
    "See the {thing} {place} {thing} for order {number}.",
    "{place} {thing} opened on {year}-03-14 at 10:30.",
    "Note: the total={number} of version 2.{number} holds.",
    "Write to {mailbox} about {thing}.",
    "Write to {role}@{role}.example, and {role} will answer. {thing} {role_title} is open.",
    "{thing} {mailbox} {place} is it.",
    "{thing} {number} {place} it is.",
    "{thing} +1 555 010 {year} it is.",
    "The {secret_cue} to {place} is its {name_cue} alone.",
    "{thing}: {place} and {code}",
    "both{mark}{thing}{mark}{place}{mark}and so on",
    "{thing}{mark}then{mark}{place}{mark}or{mark}{thing}",
    "and {thing}{mark}{thing}{mark}{thing}{mark}{thing}{mark}{thing} again",
    "of {place} {place} {place} {place} {place} {place} only",
    "a {thing} {place} is on the {place} side",
)
# Hard negatives: reuse the name templates with non-PII entities and no cue, so that only cues and
# repeated mentions separate the classes.
_MENTION_TEMPLATES = (
    *_INTRODUCTION_TEMPLATES,
    *_FOLLOW_UP_TEMPLATES,
    *_FOLLOW_UP_TEMPLATES,
)
_NON_PII_SUBSTITUTIONS = {
    "first": "{thing}",
    "last": "{place}",
    "title": "it",
    "name_cue": "the",
    "address": "{mailbox}",
}
_PHONE_FORMATS = (
    "###-###-####",
    "###) ###-####",
    "0## ### ####",
    "0# ## ## ## ##",
    "0###/#######",
)
_PLACEHOLDER_PII_TYPES = {
    **dict.fromkeys(
        ("first", "last", "first_lower", "last_lower", "given", "family"), "name"
    ),
    **dict.fromkeys(("secret", "access_key"), "secret"),
    "phone": "phone",
}


def generate_synthetic_examples(
    background_texts: Sequence[str], count: int = 250, seed: int = 0
) -> Iterator[Example]:
    """Yield ``count`` annotated texts, each extending one of ``background_texts`` if any remain."""
    rng = random.Random(seed)
    for idx in range(count):
        values = _random_placeholder_values(rng)
        templates = [
            rng.choice(_INTRODUCTION_TEMPLATES),
            *rng.sample(_FOLLOW_UP_TEMPLATES, rng.randint(0, 3)),
            *rng.sample(_LOWERCASE_NAME_TEMPLATES, rng.randint(0, 1)),
            *rng.sample(_OTHER_PII_TEMPLATES, 3),
            *rng.sample(_NON_PII_TEMPLATES, 3),
            *(
                template.format(**_NON_PII_SUBSTITUTIONS)
                for template in rng.sample(_MENTION_TEMPLATES, 6)
            ),
        ]
        rng.shuffle(templates)
        text = background_texts[idx] if idx < len(background_texts) else ""
        spans = []
        for template in templates:
            text += "\n"
            # Most non-PII entities appear only once, so the model must rely on their local context.
            if rng.random() < 0.8:
                values.update(thing=_word(rng).title(), place=_word(rng).title())
            for literal, field, _, _ in string.Formatter().parse(template):
                text += literal
                if field in _PLACEHOLDER_PII_TYPES:
                    spans.append(
                        Span(
                            _PLACEHOLDER_PII_TYPES[field],
                            len(text),
                            len(text) + len(values[field]),
                        )
                    )
                text += values.get(field, "")
        yield text, spans


def _word(chance: random.Random) -> str:
    syllables = range(chance.randint(2, 4))
    return "".join(
        chance.choice("bdfklmnprstvz") + chance.choice("aeiou") for _ in syllables
    )


def _random_placeholder_values(chance: random.Random) -> dict[str, str]:
    random_word = partial(_word, chance)

    def random_string(alphabet: str, length: int) -> str:
        return "".join(chance.choices(alphabet, k=length))

    def random_cue(cue_type: str) -> str:
        return chance.choice(CONTEXT_CUES[cue_type].split())

    first_name = random_word()
    last_name = random_word()[: 2 if chance.random() < 0.15 else None]
    secret_alphabet = string.digits + chance.choice(
        ("abcdef", "ABCDEF", string.ascii_letters)
    )
    role = chance.choice(sorted(ROLE_MAILBOXES))
    return {
        "first": first_name.title(),
        "last": last_name.title(),
        "first_lower": first_name,
        "last_lower": last_name,
        "given": chance.choice(sorted(GIVEN_NAMES)).title(),
        "family": random_word().title(),
        "role": role,
        "role_title": role.title(),
        "address": f"{first_name}.{last_name}@{random_word()}.example",
        "mailbox": f"{random_word()}@{random_word()}.example",
        "title": random_cue("title").title(),
        "name_cue": chance.choice((str.lower, str.title))(random_cue("name")),
        "phone_cue": random_cue("phone"),
        "secret_cue": chance.choice((str.lower, str.upper))(random_cue("secret")),
        "phone": "".join(
            random_string(string.digits, 1) if char == "#" else char
            for char in chance.choice(_PHONE_FORMATS)
        ),
        "secret": random_string(secret_alphabet, chance.choice((8, 12, 18, 32, 40))),
        "access_key": "AKIA" + random_string(string.ascii_uppercase + "234567", 16),
        "thing": random_word().title(),
        "place": random_word().title(),
        "mark": chance.choice(
            (" ", ", ", "; ", " | ", " - ", " / ", "!! ", " (", ") ", "** ")
        ),
        "year": str(chance.randint(1900, 2030)),
        "number": random_string(string.digits, chance.randint(1, 18)),
        "code": random_string(string.ascii_uppercase, 2)
        + random_string(string.digits, chance.randint(1, 4)),
    }
