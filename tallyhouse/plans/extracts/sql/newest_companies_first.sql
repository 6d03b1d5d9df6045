SELECT _id AS societyId, name, createdAt FROM societies ORDER BY createdAt DESC NULLS LAST, _id
