"""Synthetic training examples for the secret tagger. All credentials are randomly generated fakes.

Real secrets cannot be collected for training, so random values in common formats are inserted into
corpus text and configuration files, along with hard negatives that resemble secrets.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence
from random import Random

# Common variable names for credentials and for other long, non-secret values.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "db_password",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "access_token",
    "auth_token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "credential",
)
NON_SECRET_NAMES = (
    "commit",
    "sha1",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "etag",
    "hash",
    "id",
    "request_id",
    "uuid",
    "revision",
    "version",
    "order",
    "name",
    "host",
    "path",
    "url",
    "user",
)
# Well-known access key prefixes, each with the length of its random suffix.
KEY_PREFIXES = (
    ("ghp_", 36),
    ("glpat-", 20),
    ("sk-", 48),
    ("sk_live_", 24),
    ("AIza", 35),
)

_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name} = {value}",
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
    "<{name}>{value}</{name}>",
)
_PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "required",
    "os.environ",
    "getpass()",
    "self.value",
    "0",
)
_DEFAULT_PROSE = (
    "Keep your password secret and never share a token with anyone. The key to a good release is "
    "a short list of changes, such as internationalization in 2019 or the move to version 3.2."
)
_BASE62 = string.ascii_letters + string.digits
_SECRET_MARKER = "\0"

Example = tuple[str, list[tuple[int, int]]]


def generate_labelled_files(
    prose: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` short files, each paired with the byte ranges of its secrets."""
    generator = _ExampleGenerator(
        [text.replace(_SECRET_MARKER, " ") for text in prose if text.strip()],
        Random(seed),
    )
    return [_extract_secret_spans(generator.file()) for _ in range(count)]


def _extract_secret_spans(text: str) -> Example:
    segments = text.split(_SECRET_MARKER)
    spans = []
    offset = 0
    for index, segment in enumerate(segments):
        start = offset
        offset = offset + len(segment.encode())
        if index % 2:
            spans.append((start, offset))
    return "".join(segments), spans


class _ExampleGenerator:
    """Generates file contents in which each secret is delimited by ``_SECRET_MARKER``."""

    def __init__(self, prose: Sequence[str], rng: Random) -> None:
        self.prose = [
            text.split(" ")
            for text in [*prose, *[_DEFAULT_PROSE] * (1 + len(prose) // 10)]
        ]
        self.random = rng

    def file(self) -> str:
        if self.random.random() < 0.3:
            return "\n".join(self.statement() for _ in range(self.random.randint(1, 5)))
        left_sep, right_sep = self.random.choices(
            [" ", " ", " ", "\n", ". ", ", "], k=2
        )
        return (
            f"{self.words(16)}{left_sep}{self.statement()}{right_sep}{self.words(16)}"
        )

    def statement(self) -> str:
        return self.secret() if self.random.random() < 0.45 else self.look_alike()

    def secret(self) -> str:
        choice = self.random.choice
        token = choice([self.opaque, self.opaque, self.digest, self.branded])()
        marked_secret = (
            _SECRET_MARKER + choice([token, token, self.password()]) + _SECRET_MARKER
        )
        return choice(
            [
                *[self.assignment(SECRET_NAMES, marked_secret)] * 5,
                *[f"{_SECRET_MARKER}{self.branded()}{_SECRET_MARKER}"] * 2,
                f"Authorization: {choice(['Bearer', 'Basic'])} {_SECRET_MARKER}{token}{_SECRET_MARKER}",
                f"{choice(['postgres', 'mysql', 'https'])}://{self.word()}:{marked_secret}@db.example.com",
            ]
        )

    def look_alike(self) -> str:
        choice = self.random.choice
        randrange = self.random.randrange
        word = self.word
        non_secret = choice(
            [
                self.characters(string.digits, randrange(1, 20)),
                ".".join(str(randrange(256)) for _ in range(4)),
                f"+1 ({randrange(1000):03}) 555-{randrange(10000):04}",
                f"{word()}{choice(['.', '', '_'])}{randrange(100)}@mail{randrange(10)}.example.com",
                f"20{randrange(10, 30)}-0{randrange(1, 10)}-1{randrange(10)}T0{randrange(10)}:30:00Z",
                f"https://example.com:{randrange(9000)}/{word()}/{word()}-{randrange(9999)}.html",
                word() + "".join(word().title() for _ in range(randrange(1, 5))),
                choice([str.upper, str.lower])(
                    f"{word()}_{word()}{randrange(64)}_v{randrange(9)}"
                ),
            ]
        )
        return choice(
            [
                *[non_secret] * 3,
                self.assignment(NON_SECRET_NAMES, non_secret),
                self.assignment(NON_SECRET_NAMES, self.digest()),
                f"{choice(NON_SECRET_NAMES)} {self.digest()}",
                self.assignment(SECRET_NAMES, choice(_PLACEHOLDERS)),
                f"{choice(SECRET_NAMES)} {self.words(3)}",
            ]
        )

    def assignment(self, names: Sequence[str], value: str) -> str:
        choice = self.random.choice
        name = choice([str.lower, str.lower, str.upper, str.title])(choice(names))
        return choice(_ASSIGNMENT_TEMPLATES).format(name=name, value=value)

    def branded(self) -> str:
        """Generate a key in a recognisable format, such as a vendor-prefixed token or a JWT."""
        prefix, length = self.random.choice(KEY_PREFIXES)
        random_chars = self.characters
        url_safe = _BASE62 + "-_"
        return self.random.choice(
            [
                *[prefix + random_chars(_BASE62, length)] * 3,
                "AKIA" + random_chars(string.ascii_uppercase + string.digits, 16),
                f"xoxb-{random_chars(string.digits, 11)}-{random_chars(string.digits, 12)}-{random_chars(_BASE62, 24)}",
                f"eyJ{random_chars(_BASE62, 33)}.eyJ{random_chars(url_safe, 60)}.{random_chars(url_safe, 43)}",
            ]
        )

    def opaque(self) -> str:
        alphabets = [_BASE62, _BASE62 + "+/", string.ascii_lowercase + string.digits]
        return self.characters(
            self.random.choice(alphabets), self.random.randint(16, 64)
        )

    def digest(self) -> str:
        if self.random.random() < 0.2:
            return str(uuid.UUID(int=self.random.getrandbits(128)))
        return self.characters("0123456789abcdef", self.random.choice([20, 32, 40, 64]))

    def password(self) -> str:
        choice = self.random.choice
        randrange = self.random.randrange
        base = f"{choice([str.lower, str.title])(self.word())}{randrange(10 ** randrange(1, 5))}"
        suffix = choice(["", "_", "-", "!", "#"]) + self.characters(
            _BASE62, randrange(2, 7)
        )
        return choice([base, base + suffix, self.characters(_BASE62, randrange(8, 16))])

    def characters(self, alphabet: str, length: int) -> str:
        return "".join(self.random.choices(alphabet, k=length))

    def word(self) -> str:
        return self.characters(string.ascii_lowercase, self.random.randint(3, 9))

    def words(self, max_words: int) -> str:
        source_words = self.random.choice(self.prose)
        start = self.random.randrange(len(source_words))
        return " ".join(source_words[start : start + self.random.randint(0, max_words)])
