-- Every saved selection with every dataset row that passes its filters.
SELECT selection_id, chosen.facility_name AS chosen_name, dataset.*
FROM dashboard_selections chosen JOIN modeling_dataset dataset
    ON (coalesce(len(states), 0) = 0 OR list_contains(states, state))
   AND (coalesce(len(ownerships), 0) = 0 OR list_contains(ownerships, hospital_ownership))
   AND (coalesce(len(tiers), 0) = 0 OR list_contains(tiers, risk_tier))
