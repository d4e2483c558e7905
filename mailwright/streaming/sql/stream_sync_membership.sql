SELECT * FROM ${platform_membership}
