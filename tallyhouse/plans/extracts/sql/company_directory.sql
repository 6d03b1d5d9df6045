SELECT _id AS societyId, name AS societyName, status FROM societies
