"""Column expressions shared by the warehouse jobs (all built-in, JVM-side)."""

from farelane.functions.columns import (
    BEGINNING_OF_TIME,
    UNKNOWN,
    date_key,
    email_domain,
    full_name,
    id_text,
    money,
    payment_channel,
    phone_digits,
    strip_phone_extension,
    surrogate_key,
    unknown_sk,
    zero_money,
)
