coalesce(queue_name IN ('testqueue', 'Offshore Support - Chat Only', 'Onshore Support Chat'), false)
