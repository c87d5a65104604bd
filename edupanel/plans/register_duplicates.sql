-- Provider IDs listed more than once in the register, with their distinct categories.
SELECT ProviderID, count(*) AS "rows", count(DISTINCT Category) AS categories
FROM provider_register WHERE ProviderID IS NOT NULL GROUP BY ProviderID HAVING count(*) >= 2
