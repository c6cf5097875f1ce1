SELECT unnest(['repeated_declines', 'foreign_burst', 'high_amount', 'international_decline', 'impossible_travel',
               'back_to_back', 'night_high', 'high_velocity', 'foreign_activity']) AS rule_name
