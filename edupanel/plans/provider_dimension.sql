-- Providers with default affiliation values filled in.
SELECT provider_name, provider_code, prv, coalesce(affiliation, 'NUHEP') AS affiliation,
       coalesce(affil_status, 'current') AS affil_status, profit, type, ownership, TEQSA_type
FROM providers
