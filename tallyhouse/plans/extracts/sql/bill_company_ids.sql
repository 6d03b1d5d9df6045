SELECT _id, societyId,
       if(regexp_full_match(societyId, '[0-9a-fA-F]{24}'), lower(societyId), NULL) AS normalized,
       societyId IS NOT NULL AND normalized IS NULL AS malformed
FROM bills
