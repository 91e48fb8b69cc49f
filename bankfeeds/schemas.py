"""Declared schemas of every input and output table (Spark DDL strings)."""

STATEMENT_COLUMNS = [
    "posted_transactions_date", "description1", "description2", "description3",
    "debit_amount", "credit_amount", "balance",
]

STATEMENT_LINES = (
    "statement_id string, row_pos bigint, posted_transactions_date string, "
    "description1 string, description2 string, description3 string, "
    "debit_amount string, credit_amount string, balance string")

ENVELOPE = (
    "run_id string, source_id string, kind string, page_offset bigint, "
    "error_code string, body string, fetched_at timestamp")

ENVELOPE_KEY = ["run_id", "source_id", "kind", "page_offset"]

# Response bodies, one declared shape per kind.  Numbers that providers send
# inside JSON strings (Tink unscaledValue / scale) are declared as text so that
# no digits are lost; a string field also accepts a JSON number.
_TINK_AMOUNT = "struct<value: struct<unscaledValue: string, scale: string>, currencyCode: string>"

TINK_ACCOUNTS_BODY = (
    "accounts array<struct<id: string, name: string, type: string, "
    f"balances: struct<available: struct<amount: {_TINK_AMOUNT}>>, "
    "identifiers: struct<iban: struct<iban: string>>, "
    "dates: struct<lastRefreshed: string>>>, _corrupt_record string")

TINK_TRANSACTIONS_BODY = (
    "transactions array<struct<id: string, accountId: string, status: string, "
    f"amount: {_TINK_AMOUNT}, dates: struct<booked: string>, "
    "descriptions: struct<display: string>, types: struct<type: string>, "
    "identifiers: struct<providerTransactionId: string>>>, _corrupt_record string")

PLAID_ACCOUNTS_BODY = (
    "accounts array<struct<account_id: string, name: string, official_name: string, "
    "subtype: string, type: string, mask: string, "
    "balances: struct<current: decimal(28,6), available: decimal(28,6), "
    "`limit`: decimal(28,6), iso_currency_code: string>>>, _corrupt_record string")

PLAID_TRANSACTIONS_BODY = (
    "transactions array<struct<account_id: string, transaction_id: string, "
    "amount: decimal(28,6), date: string, iso_currency_code: string, pending: boolean, "
    "merchant_name: string, name: string, category: array<string>, "
    "transaction_type: string, payment_channel: string, "
    "pending_transaction_id: string>>, _corrupt_record string")

# Identity keeps each account's owners as raw JSON text; OWNERS parses it.
PLAID_IDENTITY_BODY = (
    "accounts array<struct<account_id: string, owners: string>>, _corrupt_record string")

OWNERS = (
    "array<struct<names: array<string>, "
    "phone_numbers: array<struct<data: string, `primary`: boolean, type: string>>, "
    "emails: array<struct<data: string, `primary`: boolean, type: string>>, "
    "addresses: array<struct<data: struct<city: string, region: string, street: string, "
    "postal_code: string, country: string>, `primary`: boolean>>>>")

# kind -> (record array field, body schema)
BODY_SCHEMAS = {
    "plaid_accounts": ("accounts", PLAID_ACCOUNTS_BODY),
    "plaid_auth": ("accounts", PLAID_ACCOUNTS_BODY),
    "plaid_identity": ("accounts", PLAID_IDENTITY_BODY),
    "plaid_transactions": ("transactions", PLAID_TRANSACTIONS_BODY),
    "tink_accounts": ("accounts", TINK_ACCOUNTS_BODY),
    "tink_transactions": ("transactions", TINK_TRANSACTIONS_BODY),
}

PURCHASE_DOCUMENT = (
    "customer_id string, Transactions array<struct<category: string, item: string, "
    "quantity: bigint, price_per_unit: decimal(28,6), total_spent: decimal(28,6), "
    "payment_method: string, location: string, transaction_date: string>>")
