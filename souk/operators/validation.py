"""Validation of raw JSON requests into accepted records and a quarantine.

Every request lands in exactly one of the two outputs. A request is
rejected as ``malformed`` when its body is not one JSON object, as
``missing_keys`` when a required key is absent (an explicit null counts as
present), and as ``null_key`` when the record key is null or of the wrong
type. Extra keys never reject.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import jsonbody as J

_OBJ = "_obj"
_TEXTS = "_texts"


@dataclass(frozen=True)
class RequestSpec:
    """What a request body must carry and how each field is decoded."""

    key: str
    required: tuple[str, ...]
    decoders: dict[str, Callable[[Column], Column]]

    def field(self, obj: Column, name: str) -> Column:
        """The decoded field, from the struct of the body's members."""
        decode, value = self.decoders[name], obj.getField(name)
        return J.text_under(name, value, F.col(_TEXTS)) if decode is J.as_text else decode(value)


EVENT_REQUEST = RequestSpec(
    key="eventId",
    required=("eventId", "eventTime", "processTime", "resourceId", "userId", "countryCode",
              "duration", "itemPrice"),
    decoders={
        "eventId": J.as_text, "eventTime": J.as_text, "processTime": J.as_text,
        "resourceId": J.as_text, "userId": J.as_text, "countryCode": J.as_text,
        "duration": J.as_int_only, "itemPrice": J.as_number_only,
    },
)

RESOURCE_REQUEST = RequestSpec(
    key="id",
    required=("id", "name", "categoryId", "providerId", "promotion"),
    decoders={
        "id": J.as_string_only, "name": J.as_string_only, "categoryId": J.as_string_only,
        "providerId": J.as_string_only, "promotion": J.as_boolean_only,
    },
)

USER_REQUEST = RequestSpec(
    key="email",
    required=("email", "name", "age"),
    decoders={"email": J.as_string_only, "name": J.as_string_only, "age": J.as_int_only},
)


def classify_requests(requests: DataFrame, spec: RequestSpec) -> DataFrame:
    """Each request with ``reason`` (NULL when accepted), ``missing_keys`` and its decoded fields."""
    # The key list is a separate, cheap pass over the text: filters on the
    # outcome are pushed below this projection, where each reference to the
    # parsed object would parse the body again.
    texts = [name for name, decode in spec.decoders.items() if decode is J.as_text]
    parsed = requests.select("request_id", "received_at", "body", J.parse_members(list(spec.decoders)).alias(_OBJ),
                             J.object_keys("body").alias("_keys"), *([J.member_texts(texts).alias(_TEXTS)] if texts else []))
    obj = F.col(_OBJ)
    missing = J.missing_keys(F.col("_keys"), list(spec.required))
    reason = (F.when(obj.isNull(), F.lit("malformed"))
               .when(F.size(missing) > 0, F.lit("missing_keys"))
               .when(spec.field(obj, spec.key).isNull(), F.lit("null_key")))
    fields = [spec.field(obj, name).alias(name) for name in spec.decoders]
    classified = parsed.select("request_id", "received_at", "body", reason.alias("reason"),
                               missing.alias("_missing"), *fields)
    return classified.withColumn(
        "missing_keys",
        F.when(F.col("reason") == "missing_keys", F.col("_missing"))
         .otherwise(F.array().cast("array<string>"))).drop("_missing")


def accepted_requests(classified: DataFrame, spec: RequestSpec) -> DataFrame:
    """Accepted requests with their decoded fields, request_id and received_at."""
    return classified.where(F.col("reason").isNull()).select(
        "request_id", "received_at", *spec.decoders.keys())


def rejected_requests(classified: DataFrame) -> DataFrame:
    """The quarantine: request_id, received_at, body unchanged, reason, missing_keys."""
    return classified.where(F.col("reason").isNotNull()).select(
        "request_id", "received_at", "body", "reason", "missing_keys")


def acknowledgements(classified: DataFrame, spec: RequestSpec) -> DataFrame:
    """One acknowledgement per accepted request: its request_id and the record's key as text."""
    return classified.where(F.col("reason").isNull()).select(
        "request_id", F.col(spec.key).cast("string").alias("external_id"))
