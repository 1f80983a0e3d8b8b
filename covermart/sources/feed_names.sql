-- The names of the ten feeds.
SELECT unnest(['motor_cancellation', 'pending_cancellation', 'policy_register', 'claim', 'reminder',
               'travel_detail', 'property_detail', 'property_area', 'travel_person', 'life_person']) AS src_name
