"""Column expressions and named SQL/Python functions."""

from strata.functions.columns import (any_differs, differs, email_domain, full_name, month_start,
                                      normalized_email, order_time, typed_null)
from strata.functions.udfs import register_discount_function, register_upper_function

__all__ = ["any_differs", "differs", "email_domain", "full_name", "month_start", "normalized_email",
           "order_time", "typed_null", "register_discount_function", "register_upper_function"]
