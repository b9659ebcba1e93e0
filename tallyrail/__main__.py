from tallyrail.cli import main

main()
