SELECT _id AS societyId, name FROM societies WHERE NOT contains(lower(coalesce(name, '')), 'excluded')
