"""Labelled training examples for the secret tagger. All credentials are randomly generated at training time.

Training on regex matches alone would only teach the tagger what the regexes already detect. Synthetic credentials
in many formats, along with hard negatives, are therefore injected into corpus passages and small config files.
"""

import random
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

INJECTIONS_PER_PASSAGE = 3
_FILLER_WORDS = "the a of to and in is for with that on we you your it this use can see from new has was are not all".split()

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
# Common credential formats: prefixes, alphabet, and the min and max length of the random part.
_PREFIXED_KEY_FORMATS = (
    (("AKIA", "ASIA"), string.ascii_uppercase + "234567", 16, 16),
    (
        (
            "ghp_",
            "gho_",
            "ghs_",
            "github_pat_",
            "npm_",
            "hf_",
            "sk_live_",
            "sk_test_",
            "sk-",
        ),
        _ALPHANUMERIC,
        24,
        48,
    ),
    (("AIza", "glpat-", "xoxb-", "xoxp-", "pypi-"), _ALPHANUMERIC + "-_", 20, 50),
    (("",), _HEX, 32, 64),
    (("",), _ALPHANUMERIC + "+/", 32, 64),
)
_PASSWORD_FORMATS = (
    (("",), _ALPHANUMERIC, 8, 30),
    (("",), string.ascii_lowercase + string.digits, 8, 24),
    (("",), _ALPHANUMERIC + "-_", 10, 30),
    (("",), _HEX, 12, 40),
)
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey access_key secret_key private_key client_secret "
    "auth auth_token access_token credential credentials db_password signing_key"
).split()
_NON_SECRET_NAMES = "name user host port path url version timeout mode id date email region level title size".split()
_ASSIGNMENT_TEMPLATES = (
    "{name}={}",
    "{name} = {}",
    "{name}: {}",
    '{name} = "{}"',
    "{name}='{}'",
    '"{name}": "{}",',
)
_INLINE_TEMPLATES = (
    "the {name} is {}",
    "--{name} {}",
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.com/main",
)
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "required",
    "getpass()",
    "${TOKEN}",
    "<your-key>",
    "config.value",
    "********",
)
# In these templates, # expands to a digit, ? to a short word and ^ to a capitalised word.
_HARD_NEGATIVE_TEMPLATES = (
    *("?.##@?#.example.com", "?@?.org", "+# (###) ###-####", "##.###.#.###"),
    *("####-##-##", "##:##:##", "v#.##.#", "####", "$##.##"),
    *("https://www.?.com/?/?-?", "/?/?/?_?.txt"),
    *("?^^", "^^^^", "?_?_?", "?-?-?", "?????", "^????", "?#"),
)


class TrainingExample(NamedTuple):
    """A text and its secret spans. `notable` holds the spans to train on: secrets and hard negatives."""

    text: str
    secrets: list[tuple[int, int]]
    notable: list[tuple[int, int]]


def generate_passage_example(passage: str, rng: random.Random) -> TrainingExample:
    """Inject synthetic snippets between the words of a secret-free passage, using filler words if it is empty."""
    words = (
        passage.split(" ")
        if passage
        else rng.choices(_FILLER_WORDS, k=rng.randint(1, 200))
    )
    snippets = [[(word, None)] for word in words]
    for _ in range(INJECTIONS_PER_PASSAGE):
        snippets.insert(
            rng.randint(0, len(snippets)),
            _generate_snippet(rng, words, _ASSIGNMENT_TEMPLATES + _INLINE_TEMPLATES),
        )
    return _assemble_example(snippets, " ")


def generate_config_example(rng: random.Random) -> TrainingExample:
    return _assemble_example(
        [
            _generate_snippet(rng, _FILLER_WORDS, _ASSIGNMENT_TEMPLATES)
            for _ in range(rng.randint(1, 6))
        ],
        "\n",
    )


def _generate_snippet(
    rng: random.Random, words: Sequence[str], templates: Sequence[str]
) -> list[tuple[str, bool | None]]:
    """Return (text, label) segments, labelled True for a secret, False for a hard negative and None for context."""
    template, names, is_secret, value = rng.choice(
        (
            (
                rng.choice(templates),
                _SECRET_NAMES,
                True,
                _generate_key(rng, _PASSWORD_FORMATS),
            ),
            (
                rng.choice(templates),
                _SECRET_NAMES + _NON_SECRET_NAMES[:4],
                True,
                _generate_key(rng, _PREFIXED_KEY_FORMATS),
            ),
            (
                rng.choice(("{}", "{}", "{}.", "{},", "({})")),
                [""],
                True,
                _generate_key(rng, _PREFIXED_KEY_FORMATS),
            ),
            (
                rng.choice(templates),
                _SECRET_NAMES,
                False,
                rng.choice(rng.choice((_PLACEHOLDERS, words))),
            ),
            (
                rng.choice(_ASSIGNMENT_TEMPLATES),
                _NON_SECRET_NAMES,
                False,
                _generate_hard_negative(rng),
            ),
            ("{}", [""], False, _generate_hard_negative(rng)),
            (
                "{}",
                [""],
                False,
                rng.choice((str, str.upper))(max(rng.choices(words, k=50), key=len)),
            ),
        )
    )
    prefix, suffix = template.replace(
        "{name}", rng.choice((str, str, str.upper))(rng.choice(names))
    ).split("{}")
    return [(prefix, None), (value, is_secret), (suffix, None)]


def _generate_key(rng: random.Random, formats: Sequence[tuple]) -> str:
    """Generate a random key with at least one digit, to distinguish it from a long word."""
    prefixes, alphabet, min_length, max_length = rng.choice(formats)
    body = rng.choices(alphabet, k=rng.randint(min_length, max_length))
    body[rng.randrange(1, len(body))] = rng.choice("234567")
    return (
        rng.choice(prefixes)
        + "".join(body)
        + ("=" * rng.randint(0, 2) if "+" in alphabet else "")
    )


def _generate_hard_negative(rng: random.Random) -> str:
    def expand_wildcard(char: str) -> str:
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return {"#": rng.choice(string.digits), "?": word, "^": word.title()}.get(
            char, char
        )

    return "".join(map(expand_wildcard, rng.choice(_HARD_NEGATIVE_TEMPLATES)))


def _assemble_example(
    snippets: Iterable[list[tuple[str, bool | None]]], separator: str
) -> TrainingExample:
    text, secret_spans, labelled_spans = "", [], []
    for snippet in snippets:
        for segment, is_secret in snippet:
            span = (len(text), len(text) + len(segment))
            secret_spans += [span] if is_secret else []
            labelled_spans += [] if is_secret is None else [span]
            text += segment
        text += separator
    return TrainingExample(text, secret_spans, labelled_spans)
