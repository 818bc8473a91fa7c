"""JSON message codec for observation records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxlake import spec

_NON_FINITE = r'"(%s)":"(NaN|Infinity|-Infinity)"' % "|".join(spec.MESSAGE_NUMBER_FIELDS)


#: Texts that a JSON reader takes for numbers.
_NUMBER_WORDS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")
#: What a number that was sent for a text field can look like once it is read as text.
_LIKE_NUMBER = r'^"?[-+]?(?:[0-9.]+(?:[eE][-+]?[0-9]+)?|NaN|Infinity|INF)"?$'
_STRICT = {"allowSingleQuotes": "false"}


def encode_record(fields: dict[str, Column]) -> Column:
    """One JSON object per record with every message key, null fields kept.

    Non-finite numbers are written as the bare tokens NaN, Infinity and
    -Infinity, which the decoder reads back.
    """
    obj = F.struct(*[fields[k].alias(k) for k in spec.MESSAGE_FIELDS])
    text = F.to_json(obj, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, _NON_FINITE, r'"$1":$2')


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (NaN tokens allowed).

    The text is read as the only element of a list, so anything after the
    object makes it fail; it has to begin and end with the object's braces.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<probe:string>>", _STRICT)
    return F.coalesce((F.size(listed) == 1) & listed[0].isNotNull() & text.rlike(r"(?s)^\s*\{.*\}\s*$"), F.lit(False))


def decode_message(value: Column, strict_text_types: bool = True) -> Column:
    """Decode a message value (binary or string) into the 11-field struct.

    A value that is null or not one JSON object gives a struct of nulls.
    Missing keys and nulls give null; a number sent as text is null for that
    field only; extra keys are ignored. With ``strict_text_types`` a number,
    truth value, object or list sent for a text field is null as well.
    """
    text = value.cast("string")
    parses = F.struct(is_json_object(text).alias("ok"), F.from_json(text, spec.MESSAGE_SCHEMA, {"mode": "PERMISSIVE"}).alias("parsed"))

    def fields(m: Column) -> Column:
        out = []
        for k in spec.MESSAGE_FIELDS:
            ok = m["ok"]
            if strict_text_types and k in spec.MESSAGE_TEXT_FIELDS:
                value = m["parsed"][k]
                # Only text that looks like a value of another type is read once more, to tell whether it is one.
                sent_as = lambda kind: F.from_json(text, f"{k} {kind}")[k].isNotNull()
                ok &= ~(
                    F.when(value.isin(*_NUMBER_WORDS), False).when(value.rlike(_LIKE_NUMBER), sent_as("DOUBLE"))
                    .when(value.isin("true", "false"), sent_as("BOOLEAN"))
                    .when(value.rlike(r"^[\[{]"), sent_as("MAP<STRING,STRING>") | sent_as("ARRAY<STRING>")).otherwise(False)
                )
            out.append(F.when(ok, m["parsed"][k]).alias(k))
        return F.struct(*out)

    # Going through a list of one gives every parse a name, so each runs once.
    return F.transform(F.array(parses), fields)[0]
