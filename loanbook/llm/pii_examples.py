"""A small synthetic training set for the PII tagger, for teams with no labelled data of their own.

Sentences are generated by filling the templates below with random letters and digits, so every name,
address and number is fake. This costs no accuracy, because the tagger only uses token shapes.
"""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Template syntax: # is a digit, ^ an upper-case letter, ~ a lower-case word, ` four hex digits and <a/b> a choice.
# Braces mark the PII span.
_STREET = "<Street/Avenue/Road/Lane/Boulevard/Drive/Ave/Rd/Blvd>"
_MAILBOX = "<~/~.~/~.##/~##/~_~/^~.^~>"
_DOMAIN = "<com/org/net/edu/~>"
_OCTET = "<#/##/1##/1##>"
_PII_TEMPLATES = {
    "email": (
        f"{{{_MAILBOX}@<~/~#.~/~.~/~-~>.{_DOMAIN}}}",
        f"{{{_MAILBOX} <[at]/(at)> ~ <[dot]/(dot)> {_DOMAIN}}}",
        f"{{{_MAILBOX}<[at]/(at)>~<[dot]/(dot)/.>{_DOMAIN}}}",
        f"{{{_MAILBOX} at ~ dot <com/org/net/edu>}}",
    ),
    "ip": (f"{{{_OCTET}.{_OCTET}.{_OCTET}.{_OCTET}}}",),
    "card": (
        "{################}",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "{#### ###### #####}",
    ),
    "phone": (
        "{(###) ###-####}",
        "{<###-###-####/###.###.####/#-###-###-####>}",
        "{+<#/##> <(###) ###-####/### ### ####/## #### ####>}",
        "<phone/Phone:/Tel./tel:/mobile/Fax:/call/Call> {<###-####/##########/##### ######/### ### ####>}",
    ),
    "national_id": (
        "{###-##-####}",
        "<SSN/SSN:/passport/Passport:/licence> {<#########/^########>}",
    ),
    "address": (f"</at /to /^~: >{{<#/##/###/####> <^~/^~ ^~> {_STREET}}}",),
    "name": (
        "<Mr/Mrs/Ms/Dr/Prof></.> {<^~/^~ ^~/^~ ^~/^~ ^~-^~>}",
        "<Dear/Hi/Hello/Regards,/Sincerely,/Signed:/Attn:> {<^~/^~ ^~>}",
        "<my name is/My name is/her name is/Name:/named> {<^~/^~ ^~/^~ ^~>}",
    ),
}
# Negative examples: PII lookalikes and typical web text noise.
_NON_PII_TEMPLATES = (
    "<#/##/###/####/#####/######/########/#########/##########>",
    "<####-##-##/##.##.####/##:##/##:##:##/####-####/##-##/###-###>",
    "<$#,###.##/##.#%/#.#/#.##/#,###,###/(####)/[##]/+##/### ###/#### #### ~>",
    "</version /release /section ><#.#.#/#.##.#/#.##>",
    "<ISBN ###-#-###-#####-#/order ##########/invoice ####-####/timestamp #############>",
    "<^~/^~ ^~/^~ ^~ ^~/the ^~ ^~/is ^~/is ^~ ^~/at ^~/^^^/^^ ^^-^^ #.#/## ^~ ^~/## ^~>",
    "<~ at ~/at ~. ^~/~ at. ^~/at, ~/is ~/name ~/the name of ^~/call ~/dot ~/dear ~/hello ~/the road/drive ~>",
    " ".join(["<at/at/At/AT/is/is/Is/IS/a/A/I/dot/name/net/call/^~/^~./~.>"] * 6),
    "<www.~.com/~.~/~.org/~-~/~_~/~'s/@~/~(~)/~#/~: ~>",
    '<~ = "``````````"/~=~/`/"~"/(~)>',
    "<~!! ^^^!! ^^^^,!!/~ | ~ | ^~. |/~*** ~&&& ~$$$ ~.%%%/~... ^~/- ~/~? ^~>",
)


def generate_labelled_examples(
    spark: SparkSession, n_sentences: int = 3000, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of synthetic sentences (``text``) and their PII ``spans``."""
    rng = Random(seed)
    table = pa.Table.from_pylist([_generate_sentence(rng) for _ in range(n_sentences)])
    return spark.createDataFrame(table)


def _generate_sentence(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 4)):
        text += _fill_template(
            rng.choice(["", "~ ", "~ ~ ", "^~ ~ ~ ", "~, ~ ", "~ ~. "]), rng
        )
        if rng.random() < 0.4:
            kind = rng.choice(list(_PII_TEMPLATES))
            prefix, value, _ = re.split(
                "[{}]", _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
            )
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
            text += prefix + value
        else:
            text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        text += _fill_template(
            rng.choice([" ~ ", " ~ ~ ", " ~ ", ", ", ". ", ". ^~ ", "! ", " | ", "; "]),
            rng,
        )
    return {"text": text.rstrip(" ,;|"), "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "^": lambda: rng.choice(ascii_uppercase),
        "~": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 9))),
        "`": lambda: f"{rng.getrandbits(16):04x}",
    }
    resolved = re.sub(
        "<([^>]*)>", lambda match: rng.choice(match[1].split("/")), template
    )
    return re.sub("[#^~`]", lambda placeholder: generators[placeholder[0]](), resolved)
