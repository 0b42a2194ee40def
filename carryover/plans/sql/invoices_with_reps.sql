WITH
-- include: migration_views
SELECT InvoiceId, CustomerId, SupportRepId, InvoiceDate, BillingAddress, BillingCity, BillingState,
       BillingPostalCode, BillingCountry FROM kept_invoice
