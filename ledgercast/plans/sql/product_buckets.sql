-- The product buckets of the renewal models.
SELECT unnest(['Casualty', 'FINPRO', 'Property', 'Surety', 'Others']) AS product_bucket
