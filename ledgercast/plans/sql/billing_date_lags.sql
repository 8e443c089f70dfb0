-- uses: described_lines
WITH lags AS (
    SELECT
        ledger_year, ledger_quarter,
        [
            d - make_date(year(d), ledger_quarter * 3 - 2, 1)
            FOR d IN [invoice_date, bill_effective_dt, cv_effective_dt, cv_expiration_dt]
        ] AS days
    FROM described_lines
    WHERE is_csr
),
means AS (
    SELECT
        ledger_year, ledger_quarter,
        sum(days[1])::DOUBLE / count(days[1]) * 100 AS avg_days_to_invoice,
        sum(abs(days[2]))::DOUBLE / count(days[2]) * 100 AS avg_days_to_bill_effective,
        sum(abs(days[3]))::DOUBLE / count(days[3]) * 100 AS avg_days_to_cv_effective,
        sum(abs(days[4]))::DOUBLE / count(days[4]) * 100 AS avg_days_to_cv_exp
    FROM lags
    GROUP BY ALL
)
SELECT
    ledger_year, ledger_quarter,
    if(abs(COLUMNS('^avg_')) % 2 = 0.5, trunc(COLUMNS('^avg_')), round(COLUMNS('^avg_'))) / 100
FROM means
