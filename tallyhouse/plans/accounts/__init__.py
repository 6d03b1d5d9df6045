"""Company account analyses: billing entities, subscriptions, bookings and history."""
