"""Synthetic training data for the secret tagger: random credentials and hard negatives injected into real text.

Labelling real secrets at scale is not feasible. Every value here is randomly generated and is not a valid credential.
"""

import string
from random import Random

# Publicly documented access token prefixes.
TOKEN_PREFIXES = (
    "AIza",
    "ghp_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)

# Config key names for secrets, non-sensitive identifiers and ordinary settings, plus placeholder values for secrets.
SECRET_NAMES = (
    "api_key",
    "apiKey",
    "auth",
    "client_secret",
    "credentials",
    "DB_PASSWORD",
    "passphrase",
    "password",
    "private_key",
    "pwd",
    "SECRET_KEY",
    "token",
)
HARMLESS_NAMES = (
    "checksum",
    "commit",
    "etag",
    "id",
    "request_id",
    "revision",
    "sha256",
    "uuid",
)
SETTING_NAMES = (
    "colour",
    "host",
    "name",
    "path",
    "port",
    "timeout",
    "title",
    "user",
    "version",
)
PLACEHOLDERS = (
    "",
    "None",
    "null",
    "false",
    "...",
    "xxxx",
    "<redacted>",
    "${VALUE}",
    "os.environ",
)

_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} => '{}'",
    "export {}='{}'",
)
_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_SECRET_MARKER = "\0"


def generate_example(
    words: list[str], random: Random
) -> tuple[str, list[tuple[int, int]]]:
    """Generate a prose or config snippet from ``words`` and return it with each secret's start and end offsets."""
    is_prose = random.random() < 0.7
    parts = (
        [(word, "") for word in words]
        if is_prose
        else [_generate_setting(words, random) for _ in range(2)]
    )
    for generate in random.choices((_generate_secret, _generate_hard_negative), k=2):
        parts.insert(random.randint(0, len(parts)), generate(words, random))
    text, spans = "", []
    for template, secret in parts:
        if secret:
            start = len(text) + template.rindex(_SECRET_MARKER)
            spans.append((start, start + len(secret)))
            template = secret.join(template.rsplit(_SECRET_MARKER, 1))
        text += template + (" " if is_prose else "\n")
    return text, spans


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))


def _random_word(words: list[str], random: Random) -> str:
    return random.choice(
        [word for word in words if word.isalpha()]
        or [_random_string(random, string.ascii_lowercase, 3, 9)]
    )


def _generate_secret(words: list[str], random: Random) -> tuple[str, str]:
    """Return a template containing ``_SECRET_MARKER`` and the secret to substitute for it."""
    prefixed_token = random.choice(TOKEN_PREFIXES) + _random_string(
        random, _ALPHANUMERIC, 20, 44
    )
    jwt = "eyJ" + ".".join(
        _random_string(random, _ALPHANUMERIC + "-_", 16, 50) for _ in range(3)
    )
    base64_token = _random_string(
        random, _ALPHANUMERIC + "+/", 20, 60
    ) + "=" * random.choice((0, 0, 1, 2))
    weak_password = (
        _random_word(words, random).title()
        + random.choice(("", "_", "!", "#"))
        + _random_string(random, string.digits, 2, 5)
    )
    password = random.choice(
        (weak_password, _random_string(random, _ALPHANUMERIC, 8, 20))
    )
    assignment = random.choice(_ASSIGNMENT_TEMPLATES).format(
        random.choice(SECRET_NAMES), _SECRET_MARKER
    )
    return random.choice(
        [
            (_SECRET_MARKER, random.choice((prefixed_token, prefixed_token, jwt))),
            (
                assignment,
                random.choice(
                    (
                        prefixed_token,
                        jwt,
                        base64_token,
                        _random_string(random, _HEX, 16, 64),
                    )
                ),
            ),
            (assignment, password),
            (
                f"Authorization: {random.choice(('Bearer', 'Basic'))} {_SECRET_MARKER}",
                random.choice((jwt, base64_token)),
            ),
            (
                f"{random.choice(('https', 'postgres'))}://{_random_word(words, random)}:{_SECRET_MARKER}@db.example.org",
                password,
            ),
            (
                f"{random.choice(('password', 'key', 'passphrase'))} is {_SECRET_MARKER}{random.choice(' .,')}",
                password,
            ),
        ]
    )


def _generate_hard_negative(words: list[str], random: Random) -> tuple[str, str]:
    def digits(min_length: int, max_length: int) -> str:
        return _random_string(random, string.digits, min_length, max_length)

    word = _random_word(words, random)
    secret_name = random.choice(SECRET_NAMES)
    uuid = "-".join(
        _random_string(random, _HEX, size, size) for size in (8, 4, 4, 4, 12)
    )
    digest = random.choice(
        (
            uuid,
            _random_string(random, _HEX, 7, 40),
            _random_string(random, _ALPHANUMERIC, 8, 24),
        )
    )
    phone = f"+{digits(1, 2)} ({digits(3, 3)}) {digits(3, 3)}-{digits(4, 4)}"
    choices = [
        random.choice(_ASSIGNMENT_TEMPLATES).format(
            random.choice(HARMLESS_NAMES), digest
        ),
        random.choice(_ASSIGNMENT_TEMPLATES).format(
            secret_name, random.choice(PLACEHOLDERS)
        ),
        f"{random.choice((secret_name, 'key', 'Basic', 'bearer'))} {random.choice(('', 'is '))}{word}",
        random.choice(
            (
                uuid,
                digits(4, 19),
                f"{word.title()}{_random_word(words, random).title()}{digits(0, 2)}",
            )
        ),
        f"{word}.{digits(1, 3)}@{_random_word(words, random)}{digits(0, 1)}.example.org",
        random.choice((".".join(digits(1, 3) for _ in range(4)), phone)),
        f"https://www.example.org{random.choice(('', ':8080'))}/{word}/{digits(1, 6)}-{_random_word(words, random)}.html",
    ]
    return random.choice(choices), ""


def _generate_setting(words: list[str], random: Random) -> tuple[str, str]:
    value = random.choice(
        (_random_word(words, random), _random_string(random, string.digits, 1, 5))
    )
    return (
        random.choice(_ASSIGNMENT_TEMPLATES).format(
            random.choice(SETTING_NAMES), value
        ),
        "",
    )
