-- The severity levels as a list. A value's level is 1 plus the number of bounds it exceeds.
SELECT ['safe', 'moderate', 'slightly_unhealthy', 'unhealthy', 'very_unhealthy']
