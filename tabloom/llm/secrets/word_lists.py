"""Common words, leet substitutions and the keyboard layout used to estimate guess cost."""

# Common passwords, documentation placeholders and password base words, most likely first.
COMMON_WORDS = """
    password admin secret test example changeme default your my the here key token api pass user root login welcome
    letmein guest demo sample dummy fake placeholder redacted hidden none null true false undefined required optional
    string value insert enter replace change todo foo bar baz new old this is not real private public access auth
    client server local dev prod staging database name id master super hello world love iloveyou monkey dragon shadow
    sunshine princess football baseball soccer hockey superman batman starwars freedom whatever trustno hunter ranger
    summer winter spring autumn flower cookie cheese coffee orange apple banana purple silver golden tiger lion eagle
    angel ninja mustang computer internet office company london paris berlin passwort geheim hallo motdepasse soleil
    bonjour contrasena clave secreto hola
""".split()

# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# US keyboard rows as (unshifted, shifted). Each row is offset half a key to the right of the one above.
KEYBOARD_ROWS = [
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
]
