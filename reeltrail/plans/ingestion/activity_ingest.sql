${landed_activity_messages}
