-- uses: bill_register
SELECT b.* REPLACE (s._id AS societyId), s.name
FROM bill_register b JOIN societies s ON s._id = lower(b.societyId)
