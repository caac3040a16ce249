"""Balances and arrears, recomputed from the repayment schedule and the payments.

Business rules shared by all jobs:

* A loan's outstanding principal is its total scheduled principal minus payments, and can be
  negative.
* A payment applies only to the installment with the same due date. Overpayments do not carry over
  to other installments.
* An installment is unpaid while its shortfall exceeds the tolerance.
* Days past due are counted from the oldest unpaid due date.
* Duplicate rows are all counted, and null amounts are ignored.
"""
