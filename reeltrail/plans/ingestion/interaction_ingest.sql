${landed_interaction_messages}
